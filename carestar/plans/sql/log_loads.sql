-- the load log after appending the newest extract's loads
WITH groups AS (
  SELECT 'hos-a' AS data_source, 'dbo.patients' AS tablename, extract_date, COUNT(*) AS rows_copied, 'ModifiedDate' AS watermarkcolumnname FROM emr_patients_a GROUP BY ALL
  UNION ALL SELECT 'hos-b', 'dbo.patients', extract_date, COUNT(*), 'Updated_Date' FROM emr_patients_b GROUP BY ALL
  UNION ALL SELECT datasource, 'dbo.encounters', extract_date, COUNT(*), 'ModifiedDate' FROM emr_encounters GROUP BY ALL
  UNION ALL SELECT datasource, 'dbo.transactions', extract_date, COUNT(*), 'ModifiedDate' FROM emr_transactions GROUP BY ALL
  UNION ALL SELECT datasource, 'dbo.providers', CAST(NULL AS DATE), COUNT(*), CAST(NULL AS VARCHAR) FROM emr_providers GROUP BY ALL
  UNION ALL SELECT datasource, 'dbo.departments', CAST(NULL AS DATE), COUNT(*), CAST(NULL AS VARCHAR) FROM emr_departments GROUP BY ALL
),
x AS (SELECT MAX(extract_date) AS d FROM emr_transactions),
loads AS (SELECT g.* FROM groups g, x WHERE g.extract_date IS NULL OR g.extract_date = x.d),
base AS (SELECT COALESCE(MAX(id), 0) AS m FROM load_logs)
SELECT id, data_source, tablename, numberofrowscopied, watermarkcolumnname, loaddate FROM load_logs
UNION ALL
SELECT base.m + ROW_NUMBER() OVER (ORDER BY data_source NULLS FIRST, tablename NULLS FIRST), data_source, tablename,
  CAST(rows_copied AS INTEGER), watermarkcolumnname, CAST(CAST(x.d AS TIMESTAMP) AS TIMESTAMPTZ)
FROM loads, base, x
