WITH cur AS (
    SELECT * FROM acc_transaction_lines
    QUALIFY row_number() OVER (PARTITION BY AL_PK ORDER BY AL_SystemLastEditTimeUtc DESC) = 1
)
-- Documents with an existing job, expanded into their current lines.
SELECT h.AH_PK, j.JH_PK, l.AL_PK
FROM acc_transaction_header h JOIN job_header j ON h.AH_JH = j.JH_PK
LEFT JOIN cur l ON l.AL_AH = h.AH_PK
