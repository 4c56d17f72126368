-- ids delivered twice in one extract with differing values
SELECT 'emr_patients_a' AS table_name, 'hos-a' AS datasource, PatientID AS source_id, extract_date,
  COUNT(DISTINCT x) AS distinct_rows, COUNT(*) AS total_rows
FROM (SELECT *, emr_patients_a AS x FROM emr_patients_a) WHERE PatientID IS NOT NULL GROUP BY ALL HAVING COUNT(DISTINCT x) > 1
UNION ALL
SELECT 'emr_patients_b' AS table_name, 'hos-b' AS datasource, ID AS source_id, extract_date,
  COUNT(DISTINCT x) AS distinct_rows, COUNT(*) AS total_rows
FROM (SELECT *, emr_patients_b AS x FROM emr_patients_b) WHERE ID IS NOT NULL GROUP BY ALL HAVING COUNT(DISTINCT x) > 1
UNION ALL
SELECT 'emr_encounters' AS table_name, datasource AS datasource, EncounterID AS source_id, extract_date,
  COUNT(DISTINCT x) AS distinct_rows, COUNT(*) AS total_rows
FROM (SELECT *, emr_encounters AS x FROM emr_encounters) WHERE EncounterID IS NOT NULL GROUP BY ALL HAVING COUNT(DISTINCT x) > 1
UNION ALL
SELECT 'emr_transactions' AS table_name, datasource AS datasource, TransactionID AS source_id, extract_date,
  COUNT(DISTINCT x) AS distinct_rows, COUNT(*) AS total_rows
FROM (SELECT *, emr_transactions AS x FROM emr_transactions) WHERE TransactionID IS NOT NULL GROUP BY ALL HAVING COUNT(DISTINCT x) > 1
