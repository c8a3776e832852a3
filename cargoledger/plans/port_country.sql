-- Origin and destination ports of each shipment resolved to port and country rows.
WITH pc AS (
    SELECT upper(rtrim(p.port.RL_Code)) AS k, p.port.RL_Code AS code, p.port.RL_PortName AS name, p.port.RL_PK AS pk,
           c.country.RN_Code AS ccode, c.country.RN_Desc AS cname, c.country.RN_PK AS cpk
    FROM (SELECT * FROM ref_code WHERE upper(rtrim(kind)) = 'PORT') p
    LEFT JOIN (SELECT * FROM ref_code WHERE upper(rtrim(kind)) = 'COUNTRY') c
        ON upper(rtrim(p.port.RL_RN_NKCountryCode)) = upper(rtrim(c.country.RN_Code))
    QUALIFY row_number() OVER (PARTITION BY upper(rtrim(p.port.RL_Code)) ORDER BY p.port.RL_PK, c.country.RN_PK NULLS LAST) = 1
)
SELECT s.JS_PK,
       o.code AS OrigUNLOCOCode, o.name AS OrigUNLOCOName, o.pk AS OrigUNLOCOPK,
       o.ccode AS OrigCountryCode, o.cname AS OrigCountryName, o.cpk AS OrigCountryPK,
       d.code AS DestUNLOCOCode, d.name AS DestUNLOCOName, d.pk AS DestUNLOCOPK,
       d.ccode AS DestCountryCode, d.cname AS DestCountryName, d.cpk AS DestCountryPK
FROM job_shipment s
LEFT JOIN pc o ON o.k = upper(rtrim(s.JS_RL_NKOrigin))
LEFT JOIN pc d ON d.k = upper(rtrim(s.JS_RL_NKDestination))
