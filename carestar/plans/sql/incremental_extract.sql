-- hos-a transaction rows on or after the date of the last logged load
WITH cut AS (
  SELECT CAST(MAX(loaddate AT TIME ZONE 'UTC') AS DATE) AS d FROM load_logs
  WHERE data_source = 'hos-a' AND tablename = 'dbo.transactions'
)
SELECT t.* FROM emr_transactions t, cut
WHERE t.datasource = 'hos-a' AND (cut.d IS NULL OR CASE WHEN regexp_full_match(trim(t.ModifiedDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(t.ModifiedDate) AS DATE) END IS NULL OR CASE WHEN regexp_full_match(trim(t.ModifiedDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(t.ModifiedDate) AS DATE) END >= cut.d)
