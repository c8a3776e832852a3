WITH regs AS (
    SELECT OH_PK, k.OK_PK AS OK_PK, k.OK_CodeType AS OK_CodeType, k.OK_CustomsRegNo AS OK_CustomsRegNo
    FROM (SELECT OH_PK, unnest(cus_codes) AS k FROM org_header)
)
-- Each organisation's lowest-key registration.
SELECT OH_PK, OK_PK, OK_CodeType, OK_CustomsRegNo FROM regs
QUALIFY row_number() OVER (PARTITION BY OH_PK ORDER BY OK_PK NULLS LAST) = 1
