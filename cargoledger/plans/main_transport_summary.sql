WITH legs AS (
    SELECT JK_PK, l.* FROM (SELECT JK_PK, unnest(legs) AS l FROM job_consol)
),
main AS (
    SELECT *, bool_or(coalesce(left(upper(rtrim(JW_RL_NKLoadPort)), 2) = 'JP' OR left(upper(rtrim(JW_RL_NKDiscPort)), 2) = 'JP', FALSE))
              OVER (PARTITION BY JK_PK) AS any_match,
           coalesce(left(upper(rtrim(JW_RL_NKLoadPort)), 2) = 'JP' OR left(upper(rtrim(JW_RL_NKDiscPort)), 2) = 'JP', FALSE) AS is_match
    FROM legs
)
-- Separate minimum of each routing field over each consol's main legs.
SELECT JK_PK, min(JW_RL_NKLoadPort COLLATE "C") AS LoadPort, min(JW_RL_NKDiscPort COLLATE "C") AS DischargePort,
       min(JW_Vessel COLLATE "C") AS Vessel, min(JW_VoyageFlight COLLATE "C") AS Voyage,
       min(JW_ETD) AS JW_ETD, min(JW_ETA) AS JW_ETA, min(JW_ATD) AS JW_ATD, min(JW_ATA) AS JW_ATA
FROM main WHERE is_match OR NOT any_match GROUP BY JK_PK
