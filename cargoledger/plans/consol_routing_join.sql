-- Every consol with each of its legs.
SELECT JK_PK, l.LegPK AS LegPK, l.LegOrder AS LegOrder, l.JW_Vessel AS JW_Vessel
FROM (SELECT JK_PK, unnest(CASE WHEN len(legs) = 0 THEN [NULL] ELSE legs END) AS l FROM job_consol)
