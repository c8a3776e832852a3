WITH cur AS (
    SELECT * FROM acc_transaction_lines
    QUALIFY row_number() OVER (PARTITION BY AL_PK ORDER BY AL_SystemLastEditTimeUtc DESC) = 1
)
-- Base rate (job rate) and today's rate (reference rate at posting) per current line.
SELECT l.AL_PK,
    CAST(CASE WHEN upper(rtrim(l.AL_RX_NKTransactionCurrency)) = 'MYR' THEN 1 ELSE coalesce(jf.JF_BaseRate, 1) END AS DECIMAL(18, 9)) AS BaseRate,
    CAST(CASE WHEN upper(rtrim(l.AL_RX_NKTransactionCurrency)) = 'MYR' THEN 1 ELSE re.RE_SellRate END AS DECIMAL(18, 9)) AS TodaysRate
FROM cur l LEFT JOIN acc_transaction_header h ON l.AL_AH = h.AH_PK
LEFT JOIN LATERAL (
    SELECT x.JF_PK, x.JF_BaseRate FROM job_ex_rate x
    WHERE x.JF_JH = h.AH_JH AND upper(rtrim(x.JF_RX_NKRateCurrency)) = upper(rtrim(l.AL_RX_NKTransactionCurrency))
    ORDER BY x.JF_PK LIMIT 1
) jf ON TRUE
LEFT JOIN LATERAL (
    SELECT x.RE_PK, x.RE_SellRate FROM ref_exchange_rate x
    WHERE upper(rtrim(x.RE_RX_NKExCurrency)) = upper(rtrim(l.AL_RX_NKTransactionCurrency))
      AND upper(rtrim(x.RE_ExRateType)) = 'BUY'
      AND h.AH_PostDate >= x.RE_StartDate AND h.AH_PostDate <= x.RE_ExpiryDate
    ORDER BY x.RE_StartDate DESC, x.RE_ExpiryDate ASC, x.RE_SellRate ASC NULLS LAST, x.RE_PK LIMIT 1
) re ON TRUE
