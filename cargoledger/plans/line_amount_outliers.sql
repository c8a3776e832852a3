-- Current lines above ten times the lower median |amount| of their (charge code, currency) group.
WITH cur AS (
    SELECT * FROM acc_transaction_lines
    QUALIFY row_number() OVER (PARTITION BY AL_PK ORDER BY AL_SystemLastEditTimeUtc DESC) = 1
),
x AS (
    SELECT AL_PK, AL_AC, upper(rtrim(AL_RX_NKTransactionCurrency)) AS currency, abs(AL_OSAmount) AS amount
    FROM cur WHERE AL_AC IS NOT NULL AND AL_RX_NKTransactionCurrency IS NOT NULL AND AL_OSAmount IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY AL_AC, currency ORDER BY amount) AS r,
              count(*) OVER (PARTITION BY AL_AC, currency) AS n
    FROM x
),
med AS (SELECT AL_AC, currency, n, amount AS median FROM ranked WHERE r = CAST(ceil(n / 2.0) AS BIGINT))
SELECT x.AL_PK, x.AL_AC, x.currency, CAST(x.amount AS DECIMAL(19, 4)) AS amount, CAST(med.median AS DECIMAL(19, 4)) AS median,
       CAST(x.amount AS DOUBLE) / CAST(med.median AS DOUBLE) AS ratio
FROM x JOIN med USING (AL_AC, currency)
WHERE med.n >= 5 AND med.median > 0 AND x.amount > 10 * med.median
