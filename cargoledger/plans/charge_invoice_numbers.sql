-- Invoice numbers of the lines each charge side was posted to.
WITH cur AS (
    SELECT * FROM acc_transaction_lines
    QUALIFY row_number() OVER (PARTITION BY AL_PK ORDER BY AL_SystemLastEditTimeUtc DESC) = 1
),
charges AS (SELECT * FROM job_charge QUALIFY row_number() OVER (PARTITION BY JR_PK) = 1),
nums AS (SELECT cur.AL_PK, h.AH_TransactionNum FROM cur JOIN acc_transaction_header h ON cur.AL_AH = h.AH_PK)
SELECT c.JR_PK, ap.AH_TransactionNum AS APTransactionNum, ar.AH_TransactionNum AS ARTransactionNum
FROM charges c LEFT JOIN nums ap ON c.JR_AL_APLine = ap.AL_PK LEFT JOIN nums ar ON c.JR_AL_ARLine = ar.AL_PK
