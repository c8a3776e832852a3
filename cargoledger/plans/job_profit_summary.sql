-- Charges, local sell, local cost and margin per job.
WITH charges AS (SELECT * FROM job_charge QUALIFY row_number() OVER (PARTITION BY JR_PK) = 1)
SELECT j.JH_PK, j.JH_JobNum, count(*) AS charge_count,
    CAST(coalesce(sum(c.JR_LocalSellAmt), 0) AS DECIMAL(29, 4)) AS local_sell,
    CAST(coalesce(sum(c.JR_LocalCostAmt), 0) AS DECIMAL(29, 4)) AS local_cost,
    CAST(coalesce(sum(c.JR_LocalSellAmt), 0) - coalesce(sum(c.JR_LocalCostAmt), 0) AS DECIMAL(30, 4)) AS margin
FROM charges c JOIN job_header j ON c.JR_JH = j.JH_PK
GROUP BY j.JH_PK, j.JH_JobNum
