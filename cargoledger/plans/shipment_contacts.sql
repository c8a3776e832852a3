-- Contact on each shipment's lowest-key consignor party.
SELECT JS_PK, p.Contact AS ContactConsignor
FROM (SELECT JS_PK, unnest(parties) AS p FROM job_shipment)
WHERE upper(rtrim(p.Role)) = 'CRD'
QUALIFY row_number() OVER (PARTITION BY JS_PK ORDER BY p.PartyPK NULLS LAST) = 1
