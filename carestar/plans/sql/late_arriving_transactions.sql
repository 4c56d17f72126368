-- transactions first delivered later than their insert date calls for
WITH per AS (
  SELECT datasource, TransactionID, extract_date, MIN(CASE WHEN regexp_full_match(InsertDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(InsertDate AS DATE) END) AS ins
  FROM emr_transactions WHERE TransactionID IS NOT NULL
  GROUP BY datasource, TransactionID, extract_date
),
firsts AS (
  SELECT datasource, TransactionID, extract_date AS first_extract, ins FROM per
  QUALIFY extract_date = MIN(extract_date) OVER (PARTITION BY datasource, TransactionID)
),
ex AS (SELECT DISTINCT extract_date FROM emr_transactions),
late AS (
  SELECT f.*, (SELECT MIN(e.extract_date) FROM ex e WHERE e.extract_date > f.ins AND e.extract_date < f.first_extract) AS should
  FROM firsts f
)
SELECT first_extract AS extract_date, datasource, COUNT(*) AS late_keys, CAST(MAX(first_extract - should) AS INTEGER) AS max_days_late
FROM late WHERE should IS NOT NULL GROUP BY ALL
