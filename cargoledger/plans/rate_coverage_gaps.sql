-- Coverage counted anew at every moment where a rate starts or has ended, and equal neighbours joined.
WITH rates AS (
    SELECT upper(rtrim(RE_RX_NKExCurrency)) AS currency, RE_StartDate AS s, RE_ExpiryDate AS e FROM ref_exchange_rate
    WHERE upper(rtrim(RE_ExRateType)) = 'BUY' AND RE_SellRate IS NOT NULL AND RE_StartDate <= RE_ExpiryDate
), lines AS (
    SELECT upper(rtrim(l.AL_RX_NKTransactionCurrency)) AS currency, h.AH_PostDate AS posted
    FROM (SELECT DISTINCT ON (AL_PK) * FROM acc_transaction_lines ORDER BY AL_PK, AL_SystemLastEditTimeUtc DESC) l
    LEFT JOIN acc_transaction_header h ON l.AL_AH = h.AH_PK
), known AS (
    SELECT DISTINCT currency FROM (SELECT upper(rtrim(RE_RX_NKExCurrency)) AS currency FROM ref_exchange_rate UNION ALL SELECT currency FROM lines)
    WHERE currency <> 'MYR'
), moments AS (
    SELECT currency, TIMESTAMP '0001-01-01' AS m FROM known
    UNION SELECT currency, s FROM rates UNION SELECT currency, e + INTERVAL 1 MICROSECOND FROM rates
), levels AS (
    SELECT m.currency, m.m, least(2, (SELECT count(*) FROM rates r WHERE r.currency = m.currency AND m.m BETWEEN r.s AND r.e)) AS level
    FROM moments m SEMI JOIN known k ON m.currency = k.currency
), firsts AS (
    SELECT * FROM levels QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY currency ORDER BY m)
), periods AS (
    SELECT *, lead(m) OVER (PARTITION BY currency ORDER BY m) AS until FROM firsts
)
SELECT p.currency, CASE level WHEN 0 THEN 'GAP' ELSE 'OVERLAP' END AS kind,
    CASE WHEN level = 2 THEN m WHEN m > TIMESTAMP '0001-01-01' THEN m - INTERVAL 1 MICROSECOND END AS start_time,
    CASE WHEN level = 2 THEN until - INTERVAL 1 MICROSECOND ELSE until END AS end_time,
    (SELECT count(*) FROM lines l WHERE l.currency = p.currency AND l.posted >= p.m AND (p.until IS NULL OR l.posted < p.until)) AS line_count
FROM periods p WHERE level <> 1
