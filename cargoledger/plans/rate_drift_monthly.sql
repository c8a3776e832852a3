-- Drift of job exchange rates from the reference BUY rate at posting, per currency and post month.
WITH cur AS (
    SELECT * FROM acc_transaction_lines
    QUALIFY row_number() OVER (PARTITION BY AL_PK ORDER BY AL_SystemLastEditTimeUtc DESC) = 1
),
x AS (
    SELECT upper(rtrim(l.AL_RX_NKTransactionCurrency)) AS currency, CAST(date_trunc('month', h.AH_PostDate) AS DATE) AS month,
           abs(CAST(jf.JF_BaseRate AS DOUBLE) - CAST(re.RE_SellRate AS DOUBLE)) / CAST(re.RE_SellRate AS DOUBLE) AS drift
    FROM cur l JOIN acc_transaction_header h ON l.AL_AH = h.AH_PK
    LEFT JOIN LATERAL (
        SELECT x.JF_BaseRate FROM job_ex_rate x
        WHERE x.JF_JH = h.AH_JH AND upper(rtrim(x.JF_RX_NKRateCurrency)) = upper(rtrim(l.AL_RX_NKTransactionCurrency))
        ORDER BY x.JF_PK LIMIT 1
    ) jf ON TRUE
    LEFT JOIN LATERAL (
        SELECT x.RE_SellRate FROM ref_exchange_rate x
        WHERE upper(rtrim(x.RE_RX_NKExCurrency)) = upper(rtrim(l.AL_RX_NKTransactionCurrency))
          AND upper(rtrim(x.RE_ExRateType)) = 'BUY'
          AND h.AH_PostDate >= x.RE_StartDate AND h.AH_PostDate <= x.RE_ExpiryDate
        ORDER BY x.RE_StartDate DESC, x.RE_ExpiryDate ASC, x.RE_SellRate ASC NULLS LAST, x.RE_PK LIMIT 1
    ) re ON TRUE
    WHERE l.AL_RX_NKTransactionCurrency IS NOT NULL AND upper(rtrim(l.AL_RX_NKTransactionCurrency)) <> 'MYR'
      AND jf.JF_BaseRate IS NOT NULL AND jf.JF_BaseRate <> 0 AND re.RE_SellRate IS NOT NULL AND re.RE_SellRate <> 0
)
SELECT currency, month, count(*) AS line_count, avg(drift) AS avg_drift, max(drift) AS max_drift
FROM x GROUP BY ALL
