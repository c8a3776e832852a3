-- Payment terms as CASH, '<days> DAYS' or nothing.
SELECT AH_PK, CASE upper(rtrim(AH_InvoiceTerm))
    WHEN 'COD' THEN 'CASH' WHEN 'INV' THEN coalesce(CAST(AH_InvoiceTermDays AS VARCHAR), '') || ' DAYS' END AS InvoiceTerms
FROM acc_transaction_header
