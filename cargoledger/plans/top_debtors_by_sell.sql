-- The ten debtors with the largest local sell.
WITH charges AS (SELECT * FROM job_charge QUALIFY row_number() OVER (PARTITION BY JR_PK) = 1),
d AS (
    SELECT JR_OH_SellAccount AS OH_PK, CAST(coalesce(sum(JR_LocalSellAmt), 0) AS DECIMAL(29, 4)) AS total_sell
    FROM charges WHERE JR_OH_SellAccount IS NOT NULL GROUP BY 1
),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY total_sell DESC, OH_PK) AS INTEGER) AS rank FROM d)
SELECT r.rank, r.OH_PK, o.OH_Code, r.total_sell
FROM r LEFT JOIN org_header o ON o.OH_PK = r.OH_PK WHERE r.rank <= 10
