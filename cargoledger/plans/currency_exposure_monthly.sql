-- Current lines per company, ledger, post month and currency.
WITH cur AS (
    SELECT * FROM acc_transaction_lines
    QUALIFY row_number() OVER (PARTITION BY AL_PK ORDER BY AL_SystemLastEditTimeUtc DESC) = 1
)
SELECT h.AH_GC, upper(rtrim(h.AH_Ledger)) AS ledger, CAST(date_trunc('month', h.AH_PostDate) AS DATE) AS month,
    upper(rtrim(l.AL_RX_NKTransactionCurrency)) AS currency, count(*) AS line_count,
    CAST(coalesce(sum(l.AL_OSAmount), 0) AS DECIMAL(29, 4)) AS os_total
FROM cur l JOIN acc_transaction_header h ON l.AL_AH = h.AH_PK
GROUP BY ALL
