-- Rows and distinct first-column values of every source table.
SELECT 'job_shipment' AS table_name, count(*) AS row_count, count(DISTINCT JS_PK) AS key_count FROM job_shipment
UNION ALL
SELECT 'job_header' AS table_name, count(*) AS row_count, count(DISTINCT JH_PK) AS key_count FROM job_header
UNION ALL
SELECT 'acc_transaction_header' AS table_name, count(*) AS row_count, count(DISTINCT AH_PK) AS key_count FROM acc_transaction_header
UNION ALL
SELECT 'acc_transaction_lines' AS table_name, count(*) AS row_count, count(DISTINCT AL_PK) AS key_count FROM acc_transaction_lines
UNION ALL
SELECT 'job_charge' AS table_name, count(*) AS row_count, count(DISTINCT JR_PK) AS key_count FROM job_charge
UNION ALL
SELECT 'job_ex_rate' AS table_name, count(*) AS row_count, count(DISTINCT JF_PK) AS key_count FROM job_ex_rate
UNION ALL
SELECT 'job_consol' AS table_name, count(*) AS row_count, count(DISTINCT JK_PK) AS key_count FROM job_consol
UNION ALL
SELECT 'job_con_ship_link' AS table_name, count(*) AS row_count, count(DISTINCT JN_PK) AS key_count FROM job_con_ship_link
UNION ALL
SELECT 'custom_add_on_value' AS table_name, count(*) AS row_count, count(DISTINCT XV_PK) AS key_count FROM custom_add_on_value
UNION ALL
SELECT 'org_header' AS table_name, count(*) AS row_count, count(DISTINCT OH_PK) AS key_count FROM org_header
UNION ALL
SELECT 'ref_exchange_rate' AS table_name, count(*) AS row_count, count(DISTINCT RE_PK) AS key_count FROM ref_exchange_rate
UNION ALL
SELECT 'ref_code' AS table_name, count(*) AS row_count, count(DISTINCT kind) AS key_count FROM ref_code
UNION ALL
SELECT 'acc_document_intake' AS table_name, count(*) AS row_count, count(DISTINCT AI_PK) AS key_count FROM acc_document_intake
UNION ALL
SELECT 'charge_quote_line' AS table_name, count(*) AS row_count, count(DISTINCT CQ_PK) AS key_count FROM charge_quote_line
