-- Charges, sell, cost and margin per company and departure month.
WITH charges AS (SELECT * FROM job_charge QUALIFY row_number() OVER (PARTITION BY JR_PK) = 1)
SELECT c.JR_GC, CAST(date_trunc('month', s.JS_E_DEP) AS DATE) AS month, count(*) AS charge_count,
    CAST(coalesce(sum(c.JR_LocalSellAmt), 0) AS DECIMAL(29, 4)) AS local_sell,
    CAST(coalesce(sum(c.JR_LocalCostAmt), 0) AS DECIMAL(29, 4)) AS local_cost,
    CAST(coalesce(sum(c.JR_LocalSellAmt), 0) - coalesce(sum(c.JR_LocalCostAmt), 0) AS DECIMAL(30, 4)) AS margin
FROM charges c JOIN job_header j ON c.JR_JH = j.JH_PK JOIN job_shipment s ON j.JH_ParentID = s.JS_PK
GROUP BY ALL
