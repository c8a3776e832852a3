-- 'n x TYPE' per container type of each shipment.
WITH t AS (
    SELECT JS_PK, upper(rtrim(c.ContainerType)) AS ty, count(*) AS n
    FROM (SELECT JS_PK, unnest(containers) AS c FROM job_shipment)
    WHERE c.ContainerType IS NOT NULL GROUP BY ALL
)
SELECT JS_PK, string_agg(CAST(n AS VARCHAR) || ' x ' || ty, ', ' ORDER BY ty COLLATE "C") AS ContainerInfo
FROM t GROUP BY JS_PK
