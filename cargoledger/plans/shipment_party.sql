-- Lowest-key consignor and consignee party per shipment with its organisation.
WITH p AS (
    SELECT JS_PK, upper(rtrim(p.Role)) AS Role, p.PartyPK AS PartyPK, p.OrgPK AS OrgPK
    FROM (SELECT JS_PK, unnest(parties) AS p FROM job_shipment)
    WHERE upper(rtrim(p.Role)) IN ('CRD', 'CED')
    QUALIFY row_number() OVER (PARTITION BY JS_PK, upper(rtrim(p.Role)) ORDER BY p.PartyPK NULLS LAST) = 1
)
SELECT p.JS_PK, p.Role, p.PartyPK, p.OrgPK, o.OH_Code, o.OH_FullName AS FullName
FROM p LEFT JOIN org_header o ON o.OH_PK = p.OrgPK
