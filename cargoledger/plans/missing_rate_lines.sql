-- Foreign-currency current lines with no valid BUY rate at posting.
WITH cur AS (
    SELECT * FROM acc_transaction_lines
    QUALIFY row_number() OVER (PARTITION BY AL_PK ORDER BY AL_SystemLastEditTimeUtc DESC) = 1
)
SELECT upper(rtrim(l.AL_RX_NKTransactionCurrency)) AS currency, CAST(date_trunc('month', h.AH_PostDate) AS DATE) AS month, count(*) AS line_count
FROM cur l JOIN acc_transaction_header h ON l.AL_AH = h.AH_PK
LEFT JOIN LATERAL (
    SELECT x.RE_PK, x.RE_SellRate FROM ref_exchange_rate x
    WHERE upper(rtrim(x.RE_RX_NKExCurrency)) = upper(rtrim(l.AL_RX_NKTransactionCurrency))
      AND upper(rtrim(x.RE_ExRateType)) = 'BUY'
      AND h.AH_PostDate >= x.RE_StartDate AND h.AH_PostDate <= x.RE_ExpiryDate
    ORDER BY x.RE_StartDate DESC, x.RE_ExpiryDate ASC, x.RE_SellRate ASC NULLS LAST, x.RE_PK LIMIT 1
) re ON TRUE
WHERE l.AL_RX_NKTransactionCurrency IS NOT NULL AND upper(rtrim(l.AL_RX_NKTransactionCurrency)) <> 'MYR'
  AND re.RE_SellRate IS NULL
GROUP BY ALL
