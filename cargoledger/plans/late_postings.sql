-- Documents, late documents and longest delay per company and ledger.
WITH d AS (
    SELECT AH_GC, upper(rtrim(AH_Ledger)) AS ledger,
           CAST(trunc((epoch_us(AH_PostDate) - epoch_us(AH_InvoiceDate)) / 86400000000.0) AS INTEGER) AS delay
    FROM acc_transaction_header WHERE AH_InvoiceDate IS NOT NULL AND AH_PostDate IS NOT NULL
)
SELECT AH_GC, ledger, count(*) AS document_count, count(*) FILTER (WHERE delay > 30) AS late_count,
       max(delay) AS max_delay_days
FROM d GROUP BY ALL
