-- Shipments, weight in KG and full-load TEU per country pair.
WITH teu AS (
    SELECT JS_PK, CAST(sum(c.TEU) AS DECIMAL(22, 3)) AS TEUSum
    FROM (SELECT JS_PK, unnest(containers) AS c FROM job_shipment)
    WHERE upper(rtrim(c.Mode)) = 'FCL' GROUP BY JS_PK
),
f AS (
    SELECT upper(rtrim(unit.Unit)) AS u, unit.Factor AS Factor FROM ref_code
    WHERE upper(rtrim(kind)) = 'UNIT' AND upper(rtrim(unit.BaseUnit)) = 'KG' AND unit.Unit IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY upper(rtrim(unit.Unit)) ORDER BY unit.Factor NULLS LAST) = 1
)
SELECT left(upper(rtrim(s.JS_RL_NKOrigin)), 2) AS origin_country, left(upper(rtrim(s.JS_RL_NKDestination)), 2) AS destination_country,
       count(*) AS shipment_count,
       CAST(coalesce(sum(CAST(round(s.JS_ActualWeight * f.Factor, 3) AS DECIMAL(12, 3))), 0) AS DECIMAL(22, 3)) AS weight_kg,
       CAST(coalesce(sum(teu.TEUSum), 0) AS DECIMAL(22, 3)) AS teu
FROM job_shipment s LEFT JOIN f ON upper(rtrim(s.JS_UnitOfWeight)) = f.u LEFT JOIN teu ON teu.JS_PK = s.JS_PK
GROUP BY ALL
