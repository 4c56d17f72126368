-- non-NULL patient ids per source encounter id and hospital
WITH src AS (
  SELECT
    EncounterID || '-' || datasource AS EncounterID, EncounterID AS SRC_EncounterID, PatientID,
    CASE WHEN regexp_full_match(EncounterDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(EncounterDate AS DATE) END AS EncounterDate, EncounterType, ProviderID, DepartmentID,
    CASE WHEN regexp_full_match(ProcedureCode, '[+-]?[0-9]+') THEN TRY_CAST(ProcedureCode AS INTEGER) END AS ProcedureCode, CASE WHEN regexp_full_match(InsertedDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(InsertedDate AS DATE) END AS SRC_InsertedDate,
    CASE WHEN regexp_full_match(ModifiedDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ModifiedDate AS DATE) END AS SRC_ModifiedDate, datasource,
    (EncounterID IS NULL OR PatientID IS NULL OR (EncounterDate IS NOT NULL AND (CASE WHEN regexp_full_match(EncounterDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(EncounterDate AS DATE) END) IS NULL)
     OR (InsertedDate IS NOT NULL AND (CASE WHEN regexp_full_match(InsertedDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(InsertedDate AS DATE) END) IS NULL) OR (ModifiedDate IS NOT NULL AND (CASE WHEN regexp_full_match(ModifiedDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ModifiedDate AS DATE) END) IS NULL)
     OR (ProcedureCode IS NOT NULL AND (CASE WHEN regexp_full_match(ProcedureCode, '[+-]?[0-9]+') THEN TRY_CAST(ProcedureCode AS INTEGER) END) IS NULL)) AS is_quarantined,
    extract_date
  FROM emr_encounters
),
winners AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY extract_date, EncounterID ORDER BY SRC_ModifiedDate DESC NULLS LAST, CAST(EncounterID AS VARCHAR) DESC NULLS LAST, CAST(SRC_EncounterID AS VARCHAR) DESC NULLS LAST, CAST(PatientID AS VARCHAR) DESC NULLS LAST, CAST(EncounterDate AS VARCHAR) DESC NULLS LAST, CAST(EncounterType AS VARCHAR) DESC NULLS LAST, CAST(ProviderID AS VARCHAR) DESC NULLS LAST, CAST(DepartmentID AS VARCHAR) DESC NULLS LAST, CAST(ProcedureCode AS VARCHAR) DESC NULLS LAST, CAST(SRC_InsertedDate AS VARCHAR) DESC NULLS LAST, CAST(SRC_ModifiedDate AS VARCHAR) DESC NULLS LAST, CAST(datasource AS VARCHAR) DESC NULLS LAST, CAST(is_quarantined AS VARCHAR) DESC NULLS LAST) AS rn
    FROM src WHERE EncounterID IS NOT NULL
  ) WHERE rn = 1
),
flagged AS (
  SELECT *, (ROW_NUMBER() OVER w = 1 OR (LAG(SRC_EncounterID) OVER w IS DISTINCT FROM SRC_EncounterID) OR (LAG(PatientID) OVER w IS DISTINCT FROM PatientID) OR (LAG(EncounterDate) OVER w IS DISTINCT FROM EncounterDate) OR (LAG(EncounterType) OVER w IS DISTINCT FROM EncounterType) OR (LAG(ProviderID) OVER w IS DISTINCT FROM ProviderID) OR (LAG(DepartmentID) OVER w IS DISTINCT FROM DepartmentID) OR (LAG(ProcedureCode) OVER w IS DISTINCT FROM ProcedureCode) OR (LAG(SRC_InsertedDate) OVER w IS DISTINCT FROM SRC_InsertedDate) OR (LAG(SRC_ModifiedDate) OVER w IS DISTINCT FROM SRC_ModifiedDate) OR (LAG(datasource) OVER w IS DISTINCT FROM datasource) OR (LAG(is_quarantined) OVER w IS DISTINCT FROM is_quarantined)) AS changed
  FROM winners
  WINDOW w AS (PARTITION BY EncounterID ORDER BY extract_date)
),
versions AS (
  SELECT *, LEAD(extract_date) OVER (PARTITION BY EncounterID ORDER BY extract_date) AS next_change
  FROM flagged WHERE changed
),
null_keys AS (
  SELECT EncounterID, SRC_EncounterID, PatientID, EncounterDate, EncounterType, ProviderID, DepartmentID, ProcedureCode, SRC_InsertedDate, SRC_ModifiedDate, datasource, is_quarantined, MIN(extract_date) AS extract_date
  FROM src WHERE EncounterID IS NULL
  GROUP BY ALL
),
history AS (
  SELECT EncounterID, SRC_EncounterID, PatientID, EncounterDate, EncounterType, ProviderID, DepartmentID, ProcedureCode, SRC_InsertedDate, SRC_ModifiedDate, datasource, is_quarantined,
    CAST(extract_date AS TIMESTAMP) AS audit_insertdate,
    CASE WHEN next_change IS NULL THEN CAST(extract_date AS TIMESTAMP) ELSE CAST(next_change AS TIMESTAMP) END AS audit_modifieddate,
    next_change IS NULL AS is_current
  FROM versions
  UNION ALL
  SELECT EncounterID, SRC_EncounterID, PatientID, EncounterDate, EncounterType, ProviderID, DepartmentID, ProcedureCode, SRC_InsertedDate, SRC_ModifiedDate, datasource, is_quarantined, CAST(extract_date AS TIMESTAMP) AS audit_insertdate, CAST(extract_date AS TIMESTAMP) AS audit_modifieddate, TRUE AS is_current
  FROM null_keys
)
SELECT SRC_EncounterID, datasource, COUNT(PatientID) AS patient_ids FROM history GROUP BY ALL ORDER BY patient_ids DESC, SRC_EncounterID ASC NULLS LAST, datasource ASC NULLS LAST
