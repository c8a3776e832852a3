WITH regs AS (
    SELECT OH_PK, k.OK_PK AS OK_PK, k.OK_CodeType AS OK_CodeType, k.OK_CustomsRegNo AS OK_CustomsRegNo
    FROM (SELECT OH_PK, unnest(cus_codes) AS k FROM org_header)
)
-- LSC registrations whose number contains '|400'.
SELECT OH_PK, OK_PK, OK_CustomsRegNo FROM regs
WHERE upper(rtrim(OK_CodeType)) = 'LSC' AND strpos(upper(OK_CustomsRegNo), '|400') > 0
