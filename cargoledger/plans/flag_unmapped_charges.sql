-- AP and AR account codes of each charge code, with ERROR where unmapped.
WITH chg AS (
    SELECT charge.AC_PK AS AC_PK, charge.AC_Code AS AC_Code, charge.AC_ChargeGroup AS AC_ChargeGroup FROM ref_code
    WHERE upper(rtrim(kind)) = 'CHARGE' AND charge.AC_PK IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY charge.AC_PK
                               ORDER BY charge.AC_Code NULLS LAST, charge.AC_ChargeGroup NULLS LAST) = 1
),
apmap AS (
    SELECT charge_map.Prefix AS Prefix, charge_map.AP_Code AS AP_Code
    FROM ref_code WHERE upper(rtrim(kind)) = 'CHARGEMAP' AND charge_map.Prefix IS NOT NULL
),
armap AS (
    SELECT charge_map.Prefix AS Prefix, charge_map.AR_Code AS AR_Code
    FROM ref_code WHERE upper(rtrim(kind)) = 'CHARGEMAP' AND charge_map.Prefix IS NOT NULL
)
SELECT c.AC_PK, coalesce(a.AP_Code, 'ERROR') AS APMappedCode, r.AR_Code AS ARMappedCode,
       CASE WHEN r.AR_Code IS NULL THEN 'ERROR' END AS ARError
FROM chg c
LEFT JOIN LATERAL (
    SELECT m.AP_Code FROM apmap m
    WHERE regexp_full_match(
        rtrim(c.AC_Code),
        '(?is)' || replace(replace(regexp_replace(rtrim(m.Prefix), '([\\.^$|?*+(){}])', '\\\1', 'g'), '%', '.*'), '_', '.'))
    ORDER BY (upper(rtrim(m.Prefix)) = upper(rtrim(c.AC_Code))) DESC, length(m.Prefix) DESC, m.Prefix, m.AP_Code NULLS LAST
    LIMIT 1
) a ON TRUE
LEFT JOIN LATERAL (
    SELECT m.AR_Code FROM armap m WHERE upper(rtrim(m.Prefix)) = upper(rtrim(c.AC_Code))
    ORDER BY m.AR_Code NULLS LAST, m.Prefix LIMIT 1
) r ON TRUE
