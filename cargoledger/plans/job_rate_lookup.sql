WITH cur AS (
    SELECT * FROM acc_transaction_lines
    QUALIFY row_number() OVER (PARTITION BY AL_PK ORDER BY AL_SystemLastEditTimeUtc DESC) = 1
)
-- Each current line's lowest-key job rate in its currency.
SELECT l.AL_PK, jf.JF_PK, jf.JF_BaseRate
FROM cur l LEFT JOIN acc_transaction_header h ON l.AL_AH = h.AH_PK
LEFT JOIN LATERAL (
    SELECT x.JF_PK, x.JF_BaseRate FROM job_ex_rate x
    WHERE x.JF_JH = h.AH_JH AND upper(rtrim(x.JF_RX_NKRateCurrency)) = upper(rtrim(l.AL_RX_NKTransactionCurrency))
    ORDER BY x.JF_PK LIMIT 1
) jf ON TRUE
