-- Every month end from 2021 to 2024 with every charge side that is open on it.
WITH months AS (
    SELECT last_day(m) AS month_end FROM (SELECT unnest(generate_series(DATE '2021-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS m)
), cur AS (
    SELECT DISTINCT ON (AL_PK) AL_PK, AL_AH FROM acc_transaction_lines ORDER BY AL_PK, AL_SystemLastEditTimeUtc DESC
), charges AS (
    SELECT DISTINCT ON (JR_PK) * FROM job_charge
), sides AS (
    SELECT JR_JH, JR_GC, 'COST' AS side, JR_LocalCostAmt AS amount, JR_AL_APLine AS line FROM charges
    UNION ALL
    SELECT JR_JH, JR_GC, 'SELL', JR_LocalSellAmt, JR_AL_ARLine FROM charges
)
SELECT s.JR_GC, s.side, m.month_end, count(*) AS open_count, CAST(sum(s.amount) AS DECIMAL(29, 4)) AS open_amount
FROM sides s JOIN job_header j ON s.JR_JH = j.JH_PK JOIN job_shipment p ON j.JH_ParentID = p.JS_PK
LEFT JOIN cur ON s.line = cur.AL_PK LEFT JOIN acc_transaction_header h ON cur.AL_AH = h.AH_PK
JOIN months m ON p.JS_E_DEP::DATE <= m.month_end AND (h.AH_PostDate IS NULL OR h.AH_PostDate::DATE > m.month_end)
WHERE s.amount <> 0
GROUP BY ALL
