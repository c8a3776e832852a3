WITH regs AS (
    SELECT OH_PK, k.OK_PK AS OK_PK, k.OK_CodeType AS OK_CodeType, k.OK_CustomsRegNo AS OK_CustomsRegNo
    FROM (SELECT OH_PK, unnest(cus_codes) AS k FROM org_header)
)
-- Lowest-key LSC registration per organisation matching the AP or AR pattern.
SELECT OH_PK, 'AP' AS profile, OK_PK, OK_CustomsRegNo FROM regs
WHERE upper(rtrim(OK_CodeType)) = 'LSC' AND strpos(upper(OK_CustomsRegNo), '|400') > 0
QUALIFY row_number() OVER (PARTITION BY OH_PK ORDER BY OK_PK) = 1
UNION ALL
SELECT OH_PK, 'AR' AS profile, OK_PK, OK_CustomsRegNo FROM regs
WHERE upper(rtrim(OK_CodeType)) = 'LSC' AND strpos(upper(OK_CustomsRegNo), '300') > 0
QUALIFY row_number() OVER (PARTITION BY OH_PK ORDER BY OK_PK) = 1
