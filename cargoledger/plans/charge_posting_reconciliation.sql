-- Posted charge sides differing from their current ledger line.
WITH cur AS (
    SELECT * FROM acc_transaction_lines
    QUALIFY row_number() OVER (PARTITION BY AL_PK ORDER BY AL_SystemLastEditTimeUtc DESC) = 1
),
charges AS (SELECT * FROM job_charge QUALIFY row_number() OVER (PARTITION BY JR_PK) = 1),
sides AS (
    SELECT JR_PK, 'COST' AS side, JR_OSCostAmt AS os_amount, JR_RX_NKCostCurrency AS currency, JR_AL_APLine AS line FROM charges
    UNION ALL
    SELECT JR_PK, 'SELL' AS side, JR_OSSellAmt AS os_amount, JR_RX_NKSellCurrency AS currency, JR_AL_ARLine AS line FROM charges
)
SELECT s.JR_PK, s.side, l.AL_PK, s.os_amount AS charge_amount, l.AL_OSAmount AS line_amount,
       CAST(abs(l.AL_OSAmount) - abs(s.os_amount) AS DECIMAL(20, 4)) AS difference
FROM sides s JOIN cur l ON l.AL_PK = s.line
WHERE abs(l.AL_OSAmount) IS DISTINCT FROM abs(s.os_amount)
   OR upper(rtrim(l.AL_RX_NKTransactionCurrency)) IS DISTINCT FROM upper(rtrim(s.currency))
