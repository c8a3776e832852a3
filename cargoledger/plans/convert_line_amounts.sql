WITH cur AS (
    SELECT * FROM acc_transaction_lines
    QUALIFY row_number() OVER (PARTITION BY AL_PK ORDER BY AL_SystemLastEditTimeUtc DESC) = 1
)
-- Each current line's line amount in MYR at its job rate.
SELECT l.AL_PK, CAST(CASE
        WHEN upper(rtrim(l.AL_RX_NKTransactionCurrency)) = 'MYR' OR jf.JF_BaseRate IS NULL OR jf.JF_BaseRate = 0
            THEN l.AL_LineAmount
        ELSE CAST(sign(l.AL_LineAmount) * sign(jf.JF_BaseRate)
                  * ((2 * abs(CAST(CAST(l.AL_LineAmount AS DECIMAL(38, 4)) * 10000 AS HUGEINT)) * 1000000000
                      + abs(CAST(CAST(jf.JF_BaseRate AS DECIMAL(38, 9)) * 1000000000 AS HUGEINT)))
                     // (2 * abs(CAST(CAST(jf.JF_BaseRate AS DECIMAL(38, 9)) * 1000000000 AS HUGEINT)))) AS DECIMAL(38, 0)) * 0.0001
    END AS DECIMAL(19, 4)) AS LocalAmount
FROM cur l LEFT JOIN acc_transaction_header h ON l.AL_AH = h.AH_PK
LEFT JOIN LATERAL (
    SELECT x.JF_PK, x.JF_BaseRate FROM job_ex_rate x
    WHERE x.JF_JH = h.AH_JH AND upper(rtrim(x.JF_RX_NKRateCurrency)) = upper(rtrim(l.AL_RX_NKTransactionCurrency))
    ORDER BY x.JF_PK LIMIT 1
) jf ON TRUE
