-- Receivables invoices aged into due buckets as of 2024-12-31, in MYR.
WITH cur AS (
    SELECT * FROM acc_transaction_lines
    QUALIFY row_number() OVER (PARTITION BY AL_PK ORDER BY AL_SystemLastEditTimeUtc DESC) = 1
),
docs AS (
    SELECT AH_PK, AH_JH, AH_GC,
        date_diff('day', CAST(CASE WHEN upper(rtrim(AH_InvoiceTerm)) = 'COD' THEN AH_InvoiceDate
                                   ELSE AH_InvoiceDate + to_days(CAST(coalesce(AH_InvoiceTermDays, 0) AS INTEGER)) END AS DATE),
                  DATE '2024-12-31') AS overdue
    FROM acc_transaction_header
    WHERE upper(rtrim(AH_Ledger)) = 'AR' AND upper(rtrim(AH_TransactionType)) = 'INV'
      AND AH_InvoiceDate IS NOT NULL AND AH_GC IS NOT NULL
),
per_doc AS (
    SELECT h.AH_PK, h.AH_GC,
        CASE WHEN h.overdue <= 0 THEN 'CURRENT' WHEN h.overdue <= 30 THEN '1-30' WHEN h.overdue <= 60 THEN '31-60'
             WHEN h.overdue <= 90 THEN '61-90' ELSE '90+' END AS bucket,
        sum(CAST(CASE
        WHEN upper(rtrim(l.AL_RX_NKTransactionCurrency)) = 'MYR' OR jf.JF_BaseRate IS NULL OR jf.JF_BaseRate = 0
            THEN l.AL_LineAmount
        ELSE CAST(sign(l.AL_LineAmount) * sign(jf.JF_BaseRate)
                  * ((2 * abs(CAST(CAST(l.AL_LineAmount AS DECIMAL(38, 4)) * 10000 AS HUGEINT)) * 1000000000
                      + abs(CAST(CAST(jf.JF_BaseRate AS DECIMAL(38, 9)) * 1000000000 AS HUGEINT)))
                     // (2 * abs(CAST(CAST(jf.JF_BaseRate AS DECIMAL(38, 9)) * 1000000000 AS HUGEINT)))) AS DECIMAL(38, 0)) * 0.0001
    END AS DECIMAL(19, 4))) AS amount
    FROM docs h LEFT JOIN cur l ON l.AL_AH = h.AH_PK
    LEFT JOIN LATERAL (
    SELECT x.JF_PK, x.JF_BaseRate FROM job_ex_rate x
    WHERE x.JF_JH = h.AH_JH AND upper(rtrim(x.JF_RX_NKRateCurrency)) = upper(rtrim(l.AL_RX_NKTransactionCurrency))
    ORDER BY x.JF_PK LIMIT 1
) jf ON TRUE
    GROUP BY ALL
)
SELECT AH_GC, bucket, count(*) AS document_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(29, 4)) AS amount
FROM per_doc GROUP BY ALL
