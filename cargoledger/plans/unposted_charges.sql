-- Charge sides with an amount and no posted ledger line.
WITH charges AS (SELECT * FROM job_charge QUALIFY row_number() OVER (PARTITION BY JR_PK) = 1),
sides AS (
    SELECT JR_PK, 'COST' AS side, JR_OSCostAmt AS os_amount, JR_RX_NKCostCurrency AS currency, JR_AL_APLine AS line FROM charges
    UNION ALL
    SELECT JR_PK, 'SELL' AS side, JR_OSSellAmt AS os_amount, JR_RX_NKSellCurrency AS currency, JR_AL_ARLine AS line FROM charges
)
SELECT s.JR_PK, s.side, s.os_amount FROM sides s
WHERE s.os_amount IS NOT NULL AND s.os_amount <> 0
  AND (s.line IS NULL OR NOT EXISTS (SELECT 1 FROM acc_transaction_lines l WHERE l.AL_PK = s.line))
