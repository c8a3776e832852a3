WITH cur AS (
    SELECT * FROM acc_transaction_lines
    QUALIFY row_number() OVER (PARTITION BY AL_PK ORDER BY AL_SystemLastEditTimeUtc DESC) = 1
)
-- Reference BUY rate valid at each current line's post date.
SELECT l.AL_PK, re.RE_PK, re.RE_SellRate
FROM cur l LEFT JOIN acc_transaction_header h ON l.AL_AH = h.AH_PK
LEFT JOIN LATERAL (
    SELECT x.RE_PK, x.RE_SellRate FROM ref_exchange_rate x
    WHERE upper(rtrim(x.RE_RX_NKExCurrency)) = upper(rtrim(l.AL_RX_NKTransactionCurrency))
      AND upper(rtrim(x.RE_ExRateType)) = 'BUY'
      AND h.AH_PostDate >= x.RE_StartDate AND h.AH_PostDate <= x.RE_ExpiryDate
    ORDER BY x.RE_StartDate DESC, x.RE_ExpiryDate ASC, x.RE_SellRate ASC NULLS LAST, x.RE_PK LIMIT 1
) re ON TRUE
