WITH legs AS (
    SELECT JK_PK, l.* FROM (SELECT JK_PK, unnest(legs) AS l FROM job_consol)
),
main AS (
    SELECT *, bool_or(coalesce(left(upper(rtrim(JW_RL_NKLoadPort)), 2) = 'JP' OR left(upper(rtrim(JW_RL_NKDiscPort)), 2) = 'JP', FALSE))
              OVER (PARTITION BY JK_PK) AS any_match,
           coalesce(left(upper(rtrim(JW_RL_NKLoadPort)), 2) = 'JP' OR left(upper(rtrim(JW_RL_NKDiscPort)), 2) = 'JP', FALSE) AS is_match
    FROM legs
)
-- Legs loading or discharging in Japan, or every leg of a consol with none.
SELECT JK_PK, LegPK FROM main WHERE is_match OR NOT any_match
