-- Latest version of each line id, with the number of distinct edit times.
WITH vc AS (SELECT AL_PK AS k, CAST(count(DISTINCT AL_SystemLastEditTimeUtc) AS INTEGER) AS version_count
            FROM acc_transaction_lines GROUP BY AL_PK),
cur AS (
    SELECT * FROM acc_transaction_lines
    QUALIFY row_number() OVER (PARTITION BY AL_PK ORDER BY AL_SystemLastEditTimeUtc DESC) = 1
)
SELECT cur.*, vc.version_count FROM cur JOIN vc ON vc.k = cur.AL_PK
