-- distinct patients and lines per payer and service month over the fact's lines
WITH src AS (
  SELECT
    TransactionID || '-' || datasource AS TransactionID, TransactionID AS SRC_TransactionID,
    EncounterID, PatientID, ProviderID, DeptID,
    CASE WHEN regexp_full_match(VisitDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(VisitDate AS DATE) END AS VisitDate, CASE WHEN regexp_full_match(ServiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ServiceDate AS DATE) END AS ServiceDate, CASE WHEN regexp_full_match(PaidDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(PaidDate AS DATE) END AS PaidDate,
    VisitType, CASE WHEN regexp_full_match(Amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(Amount AS DOUBLE) END AS Amount, AmountType, CASE WHEN regexp_full_match(PaidAmount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(PaidAmount AS DOUBLE) END AS PaidAmount, ClaimID, PayorID,
    CASE WHEN regexp_full_match(ProcedureCode, '[+-]?[0-9]+') THEN TRY_CAST(ProcedureCode AS INTEGER) END AS ProcedureCode, ICDCode, LineOfBusiness, MedicaidID, MedicareID,
    CASE WHEN regexp_full_match(InsertDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(InsertDate AS DATE) END AS SRC_InsertDate, CASE WHEN regexp_full_match(ModifiedDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ModifiedDate AS DATE) END AS SRC_ModifiedDate, datasource,
    (TransactionID IS NULL OR EncounterID IS NULL OR PatientID IS NULL OR VisitDate IS NULL
     OR (VisitDate IS NOT NULL AND (CASE WHEN regexp_full_match(VisitDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(VisitDate AS DATE) END) IS NULL) OR (ServiceDate IS NOT NULL AND (CASE WHEN regexp_full_match(ServiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ServiceDate AS DATE) END) IS NULL) OR (PaidDate IS NOT NULL AND (CASE WHEN regexp_full_match(PaidDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(PaidDate AS DATE) END) IS NULL) OR (InsertDate IS NOT NULL AND (CASE WHEN regexp_full_match(InsertDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(InsertDate AS DATE) END) IS NULL) OR (ModifiedDate IS NOT NULL AND (CASE WHEN regexp_full_match(ModifiedDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ModifiedDate AS DATE) END) IS NULL) OR (Amount IS NOT NULL AND (CASE WHEN regexp_full_match(Amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(Amount AS DOUBLE) END) IS NULL) OR (PaidAmount IS NOT NULL AND (CASE WHEN regexp_full_match(PaidAmount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(PaidAmount AS DOUBLE) END) IS NULL) OR (ProcedureCode IS NOT NULL AND (CASE WHEN regexp_full_match(ProcedureCode, '[+-]?[0-9]+') THEN TRY_CAST(ProcedureCode AS INTEGER) END) IS NULL)) AS is_quarantined,
    extract_date
  FROM emr_transactions
),
winners AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY extract_date, TransactionID ORDER BY SRC_ModifiedDate DESC NULLS LAST, CAST(TransactionID AS VARCHAR) DESC NULLS LAST, CAST(SRC_TransactionID AS VARCHAR) DESC NULLS LAST, CAST(EncounterID AS VARCHAR) DESC NULLS LAST, CAST(PatientID AS VARCHAR) DESC NULLS LAST, CAST(ProviderID AS VARCHAR) DESC NULLS LAST, CAST(DeptID AS VARCHAR) DESC NULLS LAST, CAST(VisitDate AS VARCHAR) DESC NULLS LAST, CAST(ServiceDate AS VARCHAR) DESC NULLS LAST, CAST(PaidDate AS VARCHAR) DESC NULLS LAST, CAST(VisitType AS VARCHAR) DESC NULLS LAST, CAST(Amount AS VARCHAR) DESC NULLS LAST, CAST(AmountType AS VARCHAR) DESC NULLS LAST, CAST(PaidAmount AS VARCHAR) DESC NULLS LAST, CAST(ClaimID AS VARCHAR) DESC NULLS LAST, CAST(PayorID AS VARCHAR) DESC NULLS LAST, CAST(ProcedureCode AS VARCHAR) DESC NULLS LAST, CAST(ICDCode AS VARCHAR) DESC NULLS LAST, CAST(LineOfBusiness AS VARCHAR) DESC NULLS LAST, CAST(MedicaidID AS VARCHAR) DESC NULLS LAST, CAST(MedicareID AS VARCHAR) DESC NULLS LAST, CAST(SRC_InsertDate AS VARCHAR) DESC NULLS LAST, CAST(SRC_ModifiedDate AS VARCHAR) DESC NULLS LAST, CAST(datasource AS VARCHAR) DESC NULLS LAST, CAST(is_quarantined AS VARCHAR) DESC NULLS LAST) AS rn
    FROM src WHERE TransactionID IS NOT NULL
  ) WHERE rn = 1
),
flagged AS (
  SELECT *, (ROW_NUMBER() OVER w = 1 OR (LAG(SRC_TransactionID) OVER w IS DISTINCT FROM SRC_TransactionID) OR (LAG(EncounterID) OVER w IS DISTINCT FROM EncounterID) OR (LAG(PatientID) OVER w IS DISTINCT FROM PatientID) OR (LAG(ProviderID) OVER w IS DISTINCT FROM ProviderID) OR (LAG(DeptID) OVER w IS DISTINCT FROM DeptID) OR (LAG(VisitDate) OVER w IS DISTINCT FROM VisitDate) OR (LAG(ServiceDate) OVER w IS DISTINCT FROM ServiceDate) OR (LAG(PaidDate) OVER w IS DISTINCT FROM PaidDate) OR (LAG(VisitType) OVER w IS DISTINCT FROM VisitType) OR (LAG(Amount) OVER w IS DISTINCT FROM Amount) OR (LAG(AmountType) OVER w IS DISTINCT FROM AmountType) OR (LAG(PaidAmount) OVER w IS DISTINCT FROM PaidAmount) OR (LAG(ClaimID) OVER w IS DISTINCT FROM ClaimID) OR (LAG(PayorID) OVER w IS DISTINCT FROM PayorID) OR (LAG(ProcedureCode) OVER w IS DISTINCT FROM ProcedureCode) OR (LAG(ICDCode) OVER w IS DISTINCT FROM ICDCode) OR (LAG(LineOfBusiness) OVER w IS DISTINCT FROM LineOfBusiness) OR (LAG(MedicaidID) OVER w IS DISTINCT FROM MedicaidID) OR (LAG(MedicareID) OVER w IS DISTINCT FROM MedicareID) OR (LAG(SRC_InsertDate) OVER w IS DISTINCT FROM SRC_InsertDate) OR (LAG(SRC_ModifiedDate) OVER w IS DISTINCT FROM SRC_ModifiedDate) OR (LAG(datasource) OVER w IS DISTINCT FROM datasource) OR (LAG(is_quarantined) OVER w IS DISTINCT FROM is_quarantined)) AS changed
  FROM winners
  WINDOW w AS (PARTITION BY TransactionID ORDER BY extract_date)
),
versions AS (
  SELECT *, LEAD(extract_date) OVER (PARTITION BY TransactionID ORDER BY extract_date) AS next_change
  FROM flagged WHERE changed
),
null_keys AS (
  SELECT TransactionID, SRC_TransactionID, EncounterID, PatientID, ProviderID, DeptID, VisitDate, ServiceDate, PaidDate, VisitType, Amount, AmountType, PaidAmount, ClaimID, PayorID, ProcedureCode, ICDCode, LineOfBusiness, MedicaidID, MedicareID, SRC_InsertDate, SRC_ModifiedDate, datasource, is_quarantined, MIN(extract_date) AS extract_date
  FROM src WHERE TransactionID IS NULL
  GROUP BY ALL
),
history AS (
  SELECT TransactionID, SRC_TransactionID, EncounterID, PatientID, ProviderID, DeptID, VisitDate, ServiceDate, PaidDate, VisitType, Amount, AmountType, PaidAmount, ClaimID, PayorID, ProcedureCode, ICDCode, LineOfBusiness, MedicaidID, MedicareID, SRC_InsertDate, SRC_ModifiedDate, datasource, is_quarantined,
    CAST(extract_date AS TIMESTAMP) AS audit_insertdate,
    CASE WHEN next_change IS NULL THEN CAST(extract_date AS TIMESTAMP) ELSE CAST(next_change AS TIMESTAMP) END AS audit_modifieddate,
    next_change IS NULL AS is_current
  FROM versions
  UNION ALL
  SELECT TransactionID, SRC_TransactionID, EncounterID, PatientID, ProviderID, DeptID, VisitDate, ServiceDate, PaidDate, VisitType, Amount, AmountType, PaidAmount, ClaimID, PayorID, ProcedureCode, ICDCode, LineOfBusiness, MedicaidID, MedicareID, SRC_InsertDate, SRC_ModifiedDate, datasource, is_quarantined, CAST(extract_date AS TIMESTAMP) AS audit_insertdate, CAST(extract_date AS TIMESTAMP) AS audit_modifieddate, TRUE AS is_current
  FROM null_keys
)
SELECT PayorID, date_trunc('month', ServiceDate)::DATE AS service_month,
  COUNT(DISTINCT PatientID || '-' || datasource) AS patients, COUNT(*) AS lines
FROM history WHERE is_current AND NOT is_quarantined GROUP BY ALL
