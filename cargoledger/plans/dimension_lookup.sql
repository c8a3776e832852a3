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
    SELECT charge.AC_PK AS AC_PK, charge.AC_Code AS AC_Code, charge.AC_ChargeGroup AS AC_ChargeGroup FROM ref_code
    WHERE upper(rtrim(kind)) = 'CHARGE' AND charge.AC_PK IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY charge.AC_PK
                               ORDER BY charge.AC_Code NULLS LAST, charge.AC_ChargeGroup NULLS LAST) = 1
)
-- Tax code, charge code and group of each current line.
SELECT l.AL_PK, tax.AT_Code, chg.AC_Code, chg.AC_ChargeGroup
FROM cur l LEFT JOIN tax ON l.AL_AT = tax.AT_PK LEFT JOIN chg ON l.AL_AC = chg.AC_PK
