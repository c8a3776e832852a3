-- Failed checks per current line.
WITH cur AS (
    SELECT * FROM acc_transaction_lines
    QUALIFY row_number() OVER (PARTITION BY AL_PK ORDER BY AL_SystemLastEditTimeUtc DESC) = 1
),
tax AS (SELECT DISTINCT tax.AT_PK AS AT_PK FROM ref_code WHERE upper(rtrim(kind)) = 'TAX' AND tax.AT_PK IS NOT NULL),
chg AS (SELECT DISTINCT charge.AC_PK AS AC_PK FROM ref_code WHERE upper(rtrim(kind)) = 'CHARGE' AND charge.AC_PK IS NOT NULL)
SELECT AL_PK, 'HEADER_MISSING' AS rule FROM cur l WHERE NOT EXISTS (SELECT 1 FROM acc_transaction_header h WHERE h.AH_PK = l.AL_AH)
UNION ALL SELECT AL_PK, 'TAX_MISSING' FROM cur l WHERE NOT EXISTS (SELECT 1 FROM tax WHERE tax.AT_PK = l.AL_AT)
UNION ALL SELECT AL_PK, 'CHARGE_MISSING' FROM cur l WHERE NOT EXISTS (SELECT 1 FROM chg WHERE chg.AC_PK = l.AL_AC)
UNION ALL SELECT AL_PK, 'CURRENCY_NULL' FROM cur WHERE AL_RX_NKTransactionCurrency IS NULL
UNION ALL SELECT AL_PK, 'CURRENCY_UNNORMAL' FROM cur
    WHERE AL_RX_NKTransactionCurrency IS NOT NULL AND AL_RX_NKTransactionCurrency <> upper(trim(AL_RX_NKTransactionCurrency, ' '))
UNION ALL SELECT AL_PK, 'AMOUNT_NULL' FROM cur WHERE AL_OSAmount IS NULL
