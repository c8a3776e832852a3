-- Highest-key rate per job and normalised currency.
SELECT JF_JH, upper(rtrim(JF_RX_NKRateCurrency)) AS currency, JF_PK, JF_BaseRate, JF_OH_Org
FROM job_ex_rate
QUALIFY row_number() OVER (PARTITION BY JF_JH, upper(rtrim(JF_RX_NKRateCurrency)) ORDER BY JF_PK DESC) = 1
