-- Trade direction of each charge's shipment from its company's country.
WITH charges AS (SELECT * FROM job_charge QUALIFY row_number() OVER (PARTITION BY JR_PK) = 1),
comp AS (
    SELECT company.GC_PK AS GC_PK, company.GC_RN_NKCountryCode AS country FROM ref_code
    WHERE upper(rtrim(kind)) = 'COMPANY' AND company.GC_PK IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company.GC_PK
                               ORDER BY company.GC_RX_NKLocalCurrency NULLS LAST, company.GC_RN_NKCountryCode NULLS LAST) = 1
)
SELECT c.JR_PK, s.JS_PK, CASE
    WHEN upper(rtrim(comp.country)) = left(upper(rtrim(s.JS_RL_NKOrigin)), 2)
     AND upper(rtrim(comp.country)) = left(upper(rtrim(s.JS_RL_NKDestination)), 2) THEN 'DOM'
    WHEN upper(rtrim(comp.country)) = left(upper(rtrim(s.JS_RL_NKOrigin)), 2) THEN 'EXP'
    WHEN upper(rtrim(comp.country)) = left(upper(rtrim(s.JS_RL_NKDestination)), 2) THEN 'IMP'
    ELSE 'CROSS' END AS ShipmentDirection
FROM charges c JOIN job_header j ON c.JR_JH = j.JH_PK JOIN job_shipment s ON j.JH_ParentID = s.JS_PK
LEFT JOIN comp ON c.JR_GC = comp.GC_PK
