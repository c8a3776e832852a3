-- Tax codes recoded for each ledger.
WITH t AS (SELECT tax.AT_PK AS AT_PK, upper(rtrim(tax.AT_Code)) AS c FROM ref_code WHERE upper(rtrim(kind)) = 'TAX')
SELECT AT_PK, 'AP' AS ledger, CASE c
    WHEN 'SVC' THEN 'PS-8' WHEN 'SVCLOW' THEN 'PS-6' WHEN 'SVCEXT' THEN '' WHEN 'SVCNOTAPP' THEN ''
    WHEN 'SVCREV' THEN 'SV-8' WHEN 'SVCREVLOW' THEN 'SV-6' WHEN 'SVCREVEXT' THEN '' WHEN 'FREESVC' THEN 'SV-0' ELSE c END AS MappedTaxCode
FROM t
UNION ALL
SELECT AT_PK, 'AR' AS ledger, CASE c
    WHEN 'SVC' THEN 'SV-8' WHEN 'SVCLOW' THEN 'SV-6' WHEN 'SVCEXT' THEN 'ESV-6_1' WHEN 'SVCNOTAPP' THEN 'SV-0'
    WHEN 'SVCREV' THEN 'SV-8' WHEN 'SVCREVLOW' THEN 'SV-6' WHEN 'SVCREVEXT' THEN 'ESV-6_1' WHEN 'FREESVC' THEN 'SV-0' ELSE c END AS MappedTaxCode
FROM t
