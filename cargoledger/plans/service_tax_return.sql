-- Lines, taxable amount and tax of all exported documents per company, ledger, month and mapped tax code.
WITH cur AS (
    SELECT DISTINCT ON (AL_PK) * FROM acc_transaction_lines ORDER BY AL_PK, AL_SystemLastEditTimeUtc DESC
), rates AS (
    SELECT DISTINCT ON (JF_JH, upper(rtrim(JF_RX_NKRateCurrency))) JF_JH, upper(rtrim(JF_RX_NKRateCurrency)) AS currency, JF_BaseRate AS rate
    FROM job_ex_rate ORDER BY JF_JH, upper(rtrim(JF_RX_NKRateCurrency)), JF_PK
), tax AS (
    SELECT tax.AT_PK AS AT_PK, min(upper(rtrim(tax.AT_Code))) AS code FROM ref_code WHERE upper(rtrim(kind)) = 'TAX' GROUP BY 1
), mapping(code, ap, ar) AS (
    VALUES ('SVC', 'PS-8', 'SV-8'), ('SVCLOW', 'PS-6', 'SV-6'), ('SVCEXT', '', 'ESV-6_1'), ('SVCNOTAPP', '', 'SV-0'),
           ('SVCREV', 'SV-8', 'SV-8'), ('SVCREVLOW', 'SV-6', 'SV-6'), ('SVCREVEXT', '', 'ESV-6_1'), ('FREESVC', 'SV-0', 'SV-0')
), amounts AS (
    SELECT h.AH_GC, upper(rtrim(h.AH_Ledger)) AS ledger, date_trunc('month', h.AH_InvoiceDate)::DATE AS month, l.AL_GSTVAT AS tax,
        CASE WHEN upper(rtrim(h.AH_Ledger)) = 'AP' THEN coalesce(m.ap, x.code) ELSE coalesce(m.ar, x.code) END AS MappedTaxCode,
        l.AL_LineAmount AS amount, CASE WHEN upper(rtrim(l.AL_RX_NKTransactionCurrency)) <> 'MYR' AND r.rate <> 0 THEN r.rate END AS rate
    FROM cur l JOIN acc_transaction_header h ON l.AL_AH = h.AH_PK JOIN job_header j ON h.AH_JH = j.JH_PK
    LEFT JOIN rates r ON r.JF_JH = h.AH_JH AND r.currency = upper(rtrim(l.AL_RX_NKTransactionCurrency))
    LEFT JOIN tax x ON x.AT_PK = l.AL_AT LEFT JOIN mapping m ON m.code = x.code
    WHERE h.AH_GC IS NOT NULL AND (upper(rtrim(h.AH_Ledger)) = 'AP' OR upper(rtrim(h.AH_Ledger)) = 'AR' AND upper(rtrim(h.AH_TransactionType)) = 'INV')
)
SELECT AH_GC, ledger, month, MappedTaxCode, count(*) AS line_count,
    -- Division in whole numbers rounds half away from zero exactly.
    CAST(coalesce(sum(CASE WHEN rate IS NULL THEN amount ELSE CAST(sign(amount) * sign(rate)
        * ((2 * abs(CAST(CAST(amount AS DECIMAL(38, 4)) * 10000 AS HUGEINT)) * 1000000000 + abs(CAST(CAST(rate AS DECIMAL(38, 9)) * 1000000000 AS HUGEINT)))
           // (2 * abs(CAST(CAST(rate AS DECIMAL(38, 9)) * 1000000000 AS HUGEINT)))) AS DECIMAL(34, 0)) * 0.0001 END), 0) AS DECIMAL(29, 4)) AS taxable_amount,
    CAST(coalesce(sum(tax), 0) AS DECIMAL(29, 4)) AS tax_amount
FROM amounts GROUP BY ALL
