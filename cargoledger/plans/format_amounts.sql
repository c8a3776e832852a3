WITH charges AS (SELECT * FROM job_charge QUALIFY row_number() OVER (PARTITION BY JR_PK) = 1)
-- Charge amounts as report text.
SELECT JR_PK, format('{:,.2f}', round(JR_OSCostAmt, 2)) AS OSCostAmount, format('{:,.2f}', round(JR_LocalCostAmt, 2)) AS LocalCostAmount,
       format('{:,.2f}', round(JR_OSSellAmt, 2)) AS OSSellAmount, format('{:,.2f}', round(JR_LocalSellAmt, 2)) AS LocalSellAmount
FROM charges
