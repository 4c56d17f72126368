-- incoming and quarantined transaction rows per hospital and service day
WITH rows AS (
  SELECT datasource, CASE WHEN regexp_full_match(ServiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ServiceDate AS DATE) END AS service_day,
    (TransactionID IS NULL OR EncounterID IS NULL OR PatientID IS NULL OR VisitDate IS NULL OR (VisitDate IS NOT NULL AND (CASE WHEN regexp_full_match(VisitDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(VisitDate AS DATE) END) IS NULL) OR (ServiceDate IS NOT NULL AND (CASE WHEN regexp_full_match(ServiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ServiceDate AS DATE) END) IS NULL) OR (PaidDate IS NOT NULL AND (CASE WHEN regexp_full_match(PaidDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(PaidDate AS DATE) END) IS NULL) OR (InsertDate IS NOT NULL AND (CASE WHEN regexp_full_match(InsertDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(InsertDate AS DATE) END) IS NULL) OR (ModifiedDate IS NOT NULL AND (CASE WHEN regexp_full_match(ModifiedDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ModifiedDate AS DATE) END) IS NULL) OR (Amount IS NOT NULL AND (CASE WHEN regexp_full_match(Amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(Amount AS DOUBLE) END) IS NULL) OR (PaidAmount IS NOT NULL AND (CASE WHEN regexp_full_match(PaidAmount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(PaidAmount AS DOUBLE) END) IS NULL) OR (ProcedureCode IS NOT NULL AND (CASE WHEN regexp_full_match(ProcedureCode, '[+-]?[0-9]+') THEN TRY_CAST(ProcedureCode AS INTEGER) END) IS NULL)) AS q
  FROM emr_transactions
)
SELECT datasource, service_day, COUNT(*) AS rows, COUNT(*) FILTER (WHERE q) AS quarantined FROM rows WHERE service_day IS NOT NULL GROUP BY ALL
