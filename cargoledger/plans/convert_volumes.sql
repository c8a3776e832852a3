-- JS_ActualVolume converted to M3 with the unit factor table.
WITH f AS (
    SELECT upper(rtrim(unit.Unit)) AS u, unit.Factor AS Factor FROM ref_code
    WHERE upper(rtrim(kind)) = 'UNIT' AND upper(rtrim(unit.BaseUnit)) = 'M3' AND unit.Unit IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY upper(rtrim(unit.Unit)) ORDER BY unit.Factor NULLS LAST) = 1
)
SELECT s.JS_PK, CAST(round(s.JS_ActualVolume * f.Factor, 3) AS DECIMAL(12, 3)) AS EquivalentVolume
FROM job_shipment s LEFT JOIN f ON upper(rtrim(s.JS_UnitOfVolume)) = f.u
