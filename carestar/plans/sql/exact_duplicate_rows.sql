-- total, distinct and surplus rows per landed table
SELECT 'emr_patients_a' AS table_name, COUNT(*) AS total_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM emr_patients_a)) AS distinct_rows, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM emr_patients_a)) AS surplus_rows FROM emr_patients_a
UNION ALL
SELECT 'emr_patients_b' AS table_name, COUNT(*) AS total_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM emr_patients_b)) AS distinct_rows, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM emr_patients_b)) AS surplus_rows FROM emr_patients_b
UNION ALL
SELECT 'emr_encounters' AS table_name, COUNT(*) AS total_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM emr_encounters)) AS distinct_rows, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM emr_encounters)) AS surplus_rows FROM emr_encounters
UNION ALL
SELECT 'emr_transactions' AS table_name, COUNT(*) AS total_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM emr_transactions)) AS distinct_rows, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM emr_transactions)) AS surplus_rows FROM emr_transactions
UNION ALL
SELECT 'emr_providers' AS table_name, COUNT(*) AS total_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM emr_providers)) AS distinct_rows, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM emr_providers)) AS surplus_rows FROM emr_providers
UNION ALL
SELECT 'emr_departments' AS table_name, COUNT(*) AS total_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM emr_departments)) AS distinct_rows, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM emr_departments)) AS surplus_rows FROM emr_departments
UNION ALL
SELECT 'cpt_feed' AS table_name, COUNT(*) AS total_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM cpt_feed)) AS distinct_rows, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM cpt_feed)) AS surplus_rows FROM cpt_feed
UNION ALL
SELECT 'icd_nodes' AS table_name, COUNT(*) AS total_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM icd_nodes)) AS distinct_rows, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM icd_nodes)) AS surplus_rows FROM icd_nodes
UNION ALL
SELECT 'npi_search' AS table_name, COUNT(*) AS total_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM npi_search)) AS distinct_rows, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM npi_search)) AS surplus_rows FROM npi_search
UNION ALL
SELECT 'npi_details' AS table_name, COUNT(*) AS total_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM npi_details)) AS distinct_rows, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM npi_details)) AS surplus_rows FROM npi_details
UNION ALL
SELECT 'claim_files' AS table_name, COUNT(*) AS total_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM claim_files)) AS distinct_rows, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM claim_files)) AS surplus_rows FROM claim_files
UNION ALL
SELECT 'load_logs' AS table_name, COUNT(*) AS total_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM load_logs)) AS distinct_rows, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM load_logs)) AS surplus_rows FROM load_logs
