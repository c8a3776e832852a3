-- Documents invoiced from 2022-01-01 up to the end of 2023-12-31.
SELECT AH_PK, AH_InvoiceDate FROM acc_transaction_header
WHERE AH_InvoiceDate >= TIMESTAMP '2022-01-01 00:00:00' AND AH_InvoiceDate < TIMESTAMP '2023-12-31 00:00:00' + INTERVAL 1 DAY
