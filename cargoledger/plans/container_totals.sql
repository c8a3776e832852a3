-- Full-load container count and TEU per shipment.
SELECT JS_PK, count(*) AS ContainerCount, CAST(sum(c.TEU) AS DECIMAL(22, 3)) AS TEUSum
FROM (SELECT JS_PK, unnest(containers) AS c FROM job_shipment)
WHERE upper(rtrim(c.Mode)) = 'FCL'
GROUP BY JS_PK
