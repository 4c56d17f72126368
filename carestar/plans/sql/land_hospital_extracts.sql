-- one row per hospital, entity and extract with the rows delivered
WITH groups AS (
  SELECT 'hos-a' AS data_source, 'dbo.patients' AS tablename, extract_date, COUNT(*) AS rows_copied, 'ModifiedDate' AS watermarkcolumnname FROM emr_patients_a GROUP BY ALL
  UNION ALL SELECT 'hos-b', 'dbo.patients', extract_date, COUNT(*), 'Updated_Date' FROM emr_patients_b GROUP BY ALL
  UNION ALL SELECT datasource, 'dbo.encounters', extract_date, COUNT(*), 'ModifiedDate' FROM emr_encounters GROUP BY ALL
  UNION ALL SELECT datasource, 'dbo.transactions', extract_date, COUNT(*), 'ModifiedDate' FROM emr_transactions GROUP BY ALL
  UNION ALL SELECT datasource, 'dbo.providers', CAST(NULL AS DATE), COUNT(*), CAST(NULL AS VARCHAR) FROM emr_providers GROUP BY ALL
  UNION ALL SELECT datasource, 'dbo.departments', CAST(NULL AS DATE), COUNT(*), CAST(NULL AS VARCHAR) FROM emr_departments GROUP BY ALL
)
SELECT data_source, tablename, extract_date, rows_copied FROM groups
