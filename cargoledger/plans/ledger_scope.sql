-- Receivables invoices of company 2300000000002.
SELECT AH_PK, upper(rtrim(AH_Ledger)) AS AH_Ledger, upper(rtrim(AH_TransactionType)) AS AH_TransactionType
FROM acc_transaction_header
WHERE AH_GC = 2300000000002 AND upper(rtrim(AH_Ledger)) = 'AR' AND upper(rtrim(AH_TransactionType)) = 'INV'
