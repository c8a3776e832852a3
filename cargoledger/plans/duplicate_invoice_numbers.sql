-- Document numbers used by more than one document.
SELECT upper(trim(AH_TransactionNum, ' ')) AS TransactionNum, count(*) AS document_count,
       min(AH_PK) AS min_AH_PK, max(AH_PK) AS max_AH_PK
FROM acc_transaction_header WHERE AH_TransactionNum IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
