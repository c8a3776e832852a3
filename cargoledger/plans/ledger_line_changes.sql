-- Lines whose latest version by 2024-07-01 is new since 2024-01-01 or differs from the one by then.
WITH now AS (
    SELECT DISTINCT ON (AL_PK) * FROM acc_transaction_lines
    WHERE AL_SystemLastEditTimeUtc <= TIMESTAMP '2024-07-01' ORDER BY AL_PK, AL_SystemLastEditTimeUtc DESC
), old AS (
    SELECT DISTINCT ON (AL_PK) * FROM acc_transaction_lines
    WHERE AL_SystemLastEditTimeUtc <= TIMESTAMP '2024-01-01' ORDER BY AL_PK, AL_SystemLastEditTimeUtc DESC
)
SELECT n.AL_PK, CASE WHEN o.AL_PK IS NULL THEN 'NEW' ELSE 'CHANGED' END AS change, n.* EXCLUDE (AL_PK),
    o.AL_AH AS old_AL_AH, o.AL_GSTVAT AS old_AL_GSTVAT, o.AL_OSAmount AS old_AL_OSAmount, o.AL_LineAmount AS old_AL_LineAmount
FROM now n LEFT JOIN old o USING (AL_PK)
WHERE o.AL_PK IS NULL OR n.AL_AH IS DISTINCT FROM o.AL_AH OR n.AL_AT IS DISTINCT FROM o.AL_AT OR n.AL_AC IS DISTINCT FROM o.AL_AC
    OR n.AL_RX_NKTransactionCurrency IS DISTINCT FROM o.AL_RX_NKTransactionCurrency OR n.AL_Desc IS DISTINCT FROM o.AL_Desc
    OR n.AL_GSTVAT IS DISTINCT FROM o.AL_GSTVAT OR n.AL_OSAmount IS DISTINCT FROM o.AL_OSAmount OR n.AL_LineAmount IS DISTINCT FROM o.AL_LineAmount
