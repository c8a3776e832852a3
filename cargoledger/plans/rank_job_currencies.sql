-- Deduplicated currencies of each job numbered alphabetically, NULL first.
WITH d AS (
    SELECT JF_JH, upper(rtrim(JF_RX_NKRateCurrency)) AS currency FROM job_ex_rate
    QUALIFY row_number() OVER (PARTITION BY JF_JH, upper(rtrim(JF_RX_NKRateCurrency)) ORDER BY JF_PK DESC) = 1
)
SELECT JF_JH, currency, CAST(row_number() OVER (PARTITION BY JF_JH ORDER BY currency COLLATE "C" NULLS FIRST) AS INTEGER) AS slot
FROM d
