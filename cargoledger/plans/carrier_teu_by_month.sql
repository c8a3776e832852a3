-- Shipments and full-load TEU per carrier and departure month.
WITH agent AS (
    SELECT a.OA_PK AS OA_PK, o.OH_Code AS OH_Code
    FROM (SELECT OH_PK, unnest(addresses) AS a FROM org_header) x JOIN org_header o ON o.OH_PK = x.OH_PK
),
teu AS (
    SELECT JS_PK, CAST(sum(c.TEU) AS DECIMAL(22, 3)) AS TEUSum
    FROM (SELECT JS_PK, unnest(containers) AS c FROM job_shipment)
    WHERE upper(rtrim(c.Mode)) = 'FCL' GROUP BY JS_PK
),
one AS (
    SELECT * FROM job_con_ship_link QUALIFY row_number() OVER (PARTITION BY JN_JS ORDER BY JN_PK) = 1
)
SELECT ca.OH_Code AS CarrierCode, CAST(date_trunc('month', s.JS_E_DEP) AS DATE) AS month, count(*) AS shipment_count,
       CAST(coalesce(sum(teu.TEUSum), 0) AS DECIMAL(22, 3)) AS teu
FROM job_shipment s
JOIN one ON one.JN_JS = s.JS_PK
JOIN job_consol k ON k.JK_PK = one.JN_JK
LEFT JOIN agent ca ON k.JK_OA_ShippingLineAddress = ca.OA_PK
LEFT JOIN teu ON teu.JS_PK = s.JS_PK
GROUP BY ALL
