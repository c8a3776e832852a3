-- Vessel and voyage of each consol's first leg.
SELECT JK_PK, l.JW_Vessel AS Vessel, l.JW_VoyageFlight AS Voyage
FROM (SELECT JK_PK, unnest(legs) AS l FROM job_consol)
QUALIFY row_number() OVER (PARTITION BY JK_PK ORDER BY l.LegOrder NULLS LAST, l.LegPK NULLS LAST) = 1
