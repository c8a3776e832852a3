WITH d AS (
    SELECT JF_JH, upper(rtrim(JF_RX_NKRateCurrency)) AS currency, JF_BaseRate, JF_OH_Org FROM job_ex_rate
    QUALIFY row_number() OVER (PARTITION BY JF_JH, upper(rtrim(JF_RX_NKRateCurrency)) ORDER BY JF_PK DESC) = 1
),
r AS (
    SELECT d.*, o.OH_FullName, row_number() OVER (PARTITION BY JF_JH ORDER BY currency COLLATE "C" NULLS FIRST) AS slot
    FROM d LEFT JOIN org_header o ON o.OH_PK = d.JF_OH_Org
),
slots AS (
    SELECT JF_JH AS JH_PK,
        max(CASE WHEN slot = 1 THEN JF_BaseRate END) AS Rate1, max(CASE WHEN slot = 1 THEN currency END) AS Curr1, max(CASE WHEN slot = 1 THEN OH_FullName END) AS CurrOrg1,
        max(CASE WHEN slot = 2 THEN JF_BaseRate END) AS Rate2, max(CASE WHEN slot = 2 THEN currency END) AS Curr2, max(CASE WHEN slot = 2 THEN OH_FullName END) AS CurrOrg2,
        max(CASE WHEN slot = 3 THEN JF_BaseRate END) AS Rate3, max(CASE WHEN slot = 3 THEN currency END) AS Curr3, max(CASE WHEN slot = 3 THEN OH_FullName END) AS CurrOrg3,
        max(CASE WHEN slot = 4 THEN JF_BaseRate END) AS Rate4, max(CASE WHEN slot = 4 THEN currency END) AS Curr4, max(CASE WHEN slot = 4 THEN OH_FullName END) AS CurrOrg4,
        max(CASE WHEN slot = 5 THEN JF_BaseRate END) AS Rate5, max(CASE WHEN slot = 5 THEN currency END) AS Curr5, max(CASE WHEN slot = 5 THEN OH_FullName END) AS CurrOrg5,
        max(CASE WHEN slot = 6 THEN JF_BaseRate END) AS Rate6, max(CASE WHEN slot = 6 THEN currency END) AS Curr6, max(CASE WHEN slot = 6 THEN OH_FullName END) AS CurrOrg6
    FROM r GROUP BY JF_JH
)
-- Six rate slots per job in currency order.
SELECT * FROM slots
