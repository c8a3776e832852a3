-- Rows read, rejected (NULL first column or exact repeat) and kept per source table.
SELECT 'job_shipment' AS table_name, (SELECT count(*) FROM job_shipment) AS rows_read,
       (SELECT count(*) FROM job_shipment) - (SELECT count(*) FROM (SELECT DISTINCT * FROM job_shipment WHERE JS_PK IS NOT NULL)) AS rows_rejected,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM job_shipment WHERE JS_PK IS NOT NULL)) AS rows_kept
UNION ALL
SELECT 'job_header' AS table_name, (SELECT count(*) FROM job_header) AS rows_read,
       (SELECT count(*) FROM job_header) - (SELECT count(*) FROM (SELECT DISTINCT * FROM job_header WHERE JH_PK IS NOT NULL)) AS rows_rejected,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM job_header WHERE JH_PK IS NOT NULL)) AS rows_kept
UNION ALL
SELECT 'acc_transaction_header' AS table_name, (SELECT count(*) FROM acc_transaction_header) AS rows_read,
       (SELECT count(*) FROM acc_transaction_header) - (SELECT count(*) FROM (SELECT DISTINCT * FROM acc_transaction_header WHERE AH_PK IS NOT NULL)) AS rows_rejected,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM acc_transaction_header WHERE AH_PK IS NOT NULL)) AS rows_kept
UNION ALL
SELECT 'acc_transaction_lines' AS table_name, (SELECT count(*) FROM acc_transaction_lines) AS rows_read,
       (SELECT count(*) FROM acc_transaction_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM acc_transaction_lines WHERE AL_PK IS NOT NULL)) AS rows_rejected,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM acc_transaction_lines WHERE AL_PK IS NOT NULL)) AS rows_kept
UNION ALL
SELECT 'job_charge' AS table_name, (SELECT count(*) FROM job_charge) AS rows_read,
       (SELECT count(*) FROM job_charge) - (SELECT count(*) FROM (SELECT DISTINCT * FROM job_charge WHERE JR_PK IS NOT NULL)) AS rows_rejected,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM job_charge WHERE JR_PK IS NOT NULL)) AS rows_kept
UNION ALL
SELECT 'job_ex_rate' AS table_name, (SELECT count(*) FROM job_ex_rate) AS rows_read,
       (SELECT count(*) FROM job_ex_rate) - (SELECT count(*) FROM (SELECT DISTINCT * FROM job_ex_rate WHERE JF_PK IS NOT NULL)) AS rows_rejected,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM job_ex_rate WHERE JF_PK IS NOT NULL)) AS rows_kept
UNION ALL
SELECT 'job_consol' AS table_name, (SELECT count(*) FROM job_consol) AS rows_read,
       (SELECT count(*) FROM job_consol) - (SELECT count(*) FROM (SELECT DISTINCT * FROM job_consol WHERE JK_PK IS NOT NULL)) AS rows_rejected,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM job_consol WHERE JK_PK IS NOT NULL)) AS rows_kept
UNION ALL
SELECT 'job_con_ship_link' AS table_name, (SELECT count(*) FROM job_con_ship_link) AS rows_read,
       (SELECT count(*) FROM job_con_ship_link) - (SELECT count(*) FROM (SELECT DISTINCT * FROM job_con_ship_link WHERE JN_PK IS NOT NULL)) AS rows_rejected,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM job_con_ship_link WHERE JN_PK IS NOT NULL)) AS rows_kept
UNION ALL
SELECT 'custom_add_on_value' AS table_name, (SELECT count(*) FROM custom_add_on_value) AS rows_read,
       (SELECT count(*) FROM custom_add_on_value) - (SELECT count(*) FROM (SELECT DISTINCT * FROM custom_add_on_value WHERE XV_PK IS NOT NULL)) AS rows_rejected,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM custom_add_on_value WHERE XV_PK IS NOT NULL)) AS rows_kept
UNION ALL
SELECT 'org_header' AS table_name, (SELECT count(*) FROM org_header) AS rows_read,
       (SELECT count(*) FROM org_header) - (SELECT count(*) FROM (SELECT DISTINCT * FROM org_header WHERE OH_PK IS NOT NULL)) AS rows_rejected,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM org_header WHERE OH_PK IS NOT NULL)) AS rows_kept
UNION ALL
SELECT 'ref_exchange_rate' AS table_name, (SELECT count(*) FROM ref_exchange_rate) AS rows_read,
       (SELECT count(*) FROM ref_exchange_rate) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ref_exchange_rate WHERE RE_PK IS NOT NULL)) AS rows_rejected,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ref_exchange_rate WHERE RE_PK IS NOT NULL)) AS rows_kept
UNION ALL
SELECT 'ref_code' AS table_name, (SELECT count(*) FROM ref_code) AS rows_read,
       (SELECT count(*) FROM ref_code) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ref_code WHERE kind IS NOT NULL)) AS rows_rejected,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ref_code WHERE kind IS NOT NULL)) AS rows_kept
