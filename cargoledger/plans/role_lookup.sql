WITH charges AS (SELECT * FROM job_charge QUALIFY row_number() OVER (PARTITION BY JR_PK) = 1),
tax AS (
    SELECT tax.AT_PK AS AT_PK, tax.AT_Code AS AT_Code FROM ref_code
    WHERE upper(rtrim(kind)) = 'TAX' AND tax.AT_PK IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tax.AT_PK ORDER BY tax.AT_Code NULLS LAST) = 1
)
-- Cost and sell tax codes, creditor and debtor of each charge.
SELECT c.JR_PK, ct.AT_Code AS CostTaxCode, st.AT_Code AS SellTaxCode,
       cr.OH_Code AS CreditorCode, cr.OH_FullName AS CreditorName, dr.OH_Code AS DebtorCode, dr.OH_FullName AS DebtorName
FROM charges c
LEFT JOIN tax ct ON c.JR_AT_CostGSTRate = ct.AT_PK
LEFT JOIN tax st ON c.JR_AT_SellGSTRate = st.AT_PK
LEFT JOIN org_header cr ON c.JR_OH_CostAccount = cr.OH_PK
LEFT JOIN org_header dr ON c.JR_OH_SellAccount = dr.OH_PK
