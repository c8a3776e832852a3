-- Payables line export of company 2300000000002, invoices 2022-01-01 .. 2023-12-31,
-- written with correlated LATERAL ... LIMIT 1 lookups.
WITH cur AS (
    SELECT * FROM acc_transaction_lines
    QUALIFY row_number() OVER (PARTITION BY AL_PK ORDER BY AL_SystemLastEditTimeUtc DESC) = 1
),
tax AS (
    SELECT tax.AT_PK AS AT_PK, tax.AT_Code AS AT_Code FROM ref_code
    WHERE upper(rtrim(kind)) = 'TAX' AND tax.AT_PK IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tax.AT_PK ORDER BY tax.AT_Code NULLS LAST) = 1
),
chg AS (
    SELECT charge.AC_PK AS AC_PK, charge.AC_Code AS AC_Code FROM ref_code
    WHERE upper(rtrim(kind)) = 'CHARGE' AND charge.AC_PK IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY charge.AC_PK
                               ORDER BY charge.AC_Code NULLS LAST, charge.AC_ChargeGroup NULLS LAST) = 1
),
cmap AS (
    SELECT charge_map.Prefix AS Prefix, charge_map.AP_Code AS AP_Code
    FROM ref_code WHERE upper(rtrim(kind)) = 'CHARGEMAP' AND charge_map.Prefix IS NOT NULL
),
regs AS (
    SELECT OH_PK, k.OK_PK AS OK_PK, k.OK_CodeType AS OK_CodeType, k.OK_CustomsRegNo AS OK_CustomsRegNo
    FROM (SELECT OH_PK, unnest(cus_codes) AS k FROM org_header)
),
docs AS (
    SELECT * FROM acc_transaction_header
    WHERE AH_GC = 2300000000002 AND upper(rtrim(AH_Ledger)) = 'AP'
      AND AH_InvoiceDate >= TIMESTAMP '2022-01-01 00:00:00'
      AND AH_InvoiceDate < TIMESTAMP '2023-12-31 00:00:00' + INTERVAL 1 DAY
)
SELECT
    h.AH_InvoiceDate AS InvoiceDate,
    h.AH_TransactionNum AS InvoiceNum,
    l.AL_RX_NKTransactionCurrency AS CostCurr,
    l.AL_Desc AS ChargeDesc,
    l.AL_GSTVAT AS LocalTaxAmount,
    abs(l.AL_OSAmount) AS LineTotal,
    tax.AT_Code AS TaxCode,
    chg.AC_Code AS ChargeCode,
    j.JH_JobNum AS JobNum,
    j.JH_GS_NKRepSales AS Sales,
    CASE WHEN strpos(reg.OK_CustomsRegNo, '|') > 0
         THEN substr(reg.OK_CustomsRegNo, strpos(reg.OK_CustomsRegNo, '|') + 1)
         ELSE reg.OK_CustomsRegNo END AS CleanCustomsRegNo,
    coalesce(cm.AP_Code, 'ERROR') AS ChargeMappedCode,
    CAST(abs(CASE
        WHEN upper(rtrim(l.AL_RX_NKTransactionCurrency)) = 'MYR' OR jf.JF_BaseRate IS NULL OR jf.JF_BaseRate = 0
            THEN l.AL_LineAmount
        ELSE CAST(sign(l.AL_LineAmount) * sign(jf.JF_BaseRate)
                  * ((2 * abs(CAST(CAST(l.AL_LineAmount AS DECIMAL(38, 4)) * 10000 AS HUGEINT)) * 1000000000
                      + abs(CAST(CAST(jf.JF_BaseRate AS DECIMAL(38, 9)) * 1000000000 AS HUGEINT)))
                     // (2 * abs(CAST(CAST(jf.JF_BaseRate AS DECIMAL(38, 9)) * 1000000000 AS HUGEINT)))) AS DECIMAL(38, 0)) * 0.0001
    END) AS DECIMAL(19, 4)) AS LocalAmount,
    CAST(CASE WHEN upper(rtrim(l.AL_RX_NKTransactionCurrency)) = 'MYR' THEN 1
              ELSE coalesce(jf.JF_BaseRate, 1) END AS DECIMAL(18, 9)) AS BaseRate,
    CASE upper(rtrim(h.AH_InvoiceTerm))
        WHEN 'COD' THEN 'CASH'
        WHEN 'INV' THEN coalesce(CAST(h.AH_InvoiceTermDays AS VARCHAR), '') || ' DAYS'
    END AS InvoiceTerms,
    CAST(CASE WHEN upper(rtrim(l.AL_RX_NKTransactionCurrency)) = 'MYR' THEN 1
              ELSE re.RE_SellRate END AS DECIMAL(18, 9)) AS TodaysRate,
    CASE upper(rtrim(tax.AT_Code))
        WHEN 'SVC' THEN 'PS-8' WHEN 'SVCLOW' THEN 'PS-6' WHEN 'SVCEXT' THEN '' WHEN 'SVCNOTAPP' THEN ''
        WHEN 'SVCREV' THEN 'SV-8' WHEN 'SVCREVLOW' THEN 'SV-6' WHEN 'SVCREVEXT' THEN '' WHEN 'FREESVC' THEN 'SV-0'
        ELSE upper(rtrim(tax.AT_Code))
    END AS MappedTaxCode
FROM job_header j
JOIN docs h ON h.AH_JH = j.JH_PK
LEFT JOIN cur l ON l.AL_AH = h.AH_PK
LEFT JOIN tax ON l.AL_AT = tax.AT_PK
LEFT JOIN chg ON l.AL_AC = chg.AC_PK
LEFT JOIN LATERAL (
    SELECT x.JF_BaseRate FROM job_ex_rate x
    WHERE x.JF_JH = j.JH_PK
      AND upper(rtrim(x.JF_RX_NKRateCurrency)) = upper(rtrim(l.AL_RX_NKTransactionCurrency))
    ORDER BY x.JF_PK LIMIT 1
) jf ON TRUE
LEFT JOIN LATERAL (
    SELECT r.OK_CustomsRegNo FROM regs r
    WHERE r.OH_PK = h.AH_OH AND upper(rtrim(r.OK_CodeType)) = 'LSC' AND strpos(upper(r.OK_CustomsRegNo), '|400') > 0
    ORDER BY r.OK_PK LIMIT 1
) reg ON TRUE
LEFT JOIN LATERAL (
    SELECT x.RE_SellRate FROM ref_exchange_rate x
    WHERE upper(rtrim(x.RE_RX_NKExCurrency)) = upper(rtrim(l.AL_RX_NKTransactionCurrency))
      AND upper(rtrim(x.RE_ExRateType)) = 'BUY'
      AND h.AH_PostDate >= x.RE_StartDate AND h.AH_PostDate <= x.RE_ExpiryDate
    ORDER BY x.RE_StartDate DESC, x.RE_ExpiryDate ASC, x.RE_SellRate ASC NULLS LAST, x.RE_PK LIMIT 1
) re ON TRUE
LEFT JOIN LATERAL (
    SELECT m.AP_Code FROM cmap m
    WHERE regexp_full_match(
        rtrim(chg.AC_Code),
        '(?is)' || replace(replace(regexp_replace(rtrim(m.Prefix), '([\\.^$|?*+(){}])', '\\\1', 'g'), '%', '.*'), '_', '.'))
    ORDER BY (upper(rtrim(m.Prefix)) = upper(rtrim(chg.AC_Code))) DESC, length(m.Prefix) DESC, m.Prefix, m.AP_Code NULLS LAST
    LIMIT 1
) cm ON TRUE
ORDER BY JobNum NULLS FIRST
