-- Documents of organisation 10900000000000, which must exist.
SELECT h.AH_PK, h.AH_OH FROM acc_transaction_header h
WHERE h.AH_OH = 10900000000000 AND EXISTS (SELECT 1 FROM org_header o WHERE o.OH_PK = h.AH_OH)
