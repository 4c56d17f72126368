-- both hospitals' patient rows on one model
WITH src AS (
  SELECT
    SRC_PatientID || '-' || datasource AS Patient_Key, SRC_PatientID, FirstName, LastName, MiddleName,
    SSN, PhoneNumber, Gender, CASE WHEN regexp_full_match(DOB_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(DOB_raw AS DATE) END AS DOB, Address,
    CAST(CASE WHEN regexp_full_match(MOD_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(MOD_raw AS DATE) END AS TIMESTAMP) AS SRC_ModifiedDate, datasource,
    (SRC_PatientID IS NULL OR DOB_raw IS NULL OR FirstName IS NULL OR COALESCE(lower(FirstName) = 'null', FALSE)
     OR (DOB_raw IS NOT NULL AND (CASE WHEN regexp_full_match(DOB_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(DOB_raw AS DATE) END) IS NULL) OR (MOD_raw IS NOT NULL AND (CASE WHEN regexp_full_match(MOD_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(MOD_raw AS DATE) END) IS NULL)) AS is_quarantined,
    extract_date
  FROM (
  SELECT PatientID AS SRC_PatientID, FirstName AS FirstName, LastName AS LastName, MiddleName AS MiddleName,
    SSN, PhoneNumber, Gender, DOB AS DOB_raw, Address, ModifiedDate AS MOD_raw, 'hos-a' AS datasource, extract_date
  FROM emr_patients_a
  UNION ALL
  SELECT ID AS SRC_PatientID, F_Name AS FirstName, L_Name AS LastName, M_Name AS MiddleName,
    SSN, PhoneNumber, Gender, DOB AS DOB_raw, Address, Updated_Date AS MOD_raw, 'hos-b' AS datasource, extract_date
  FROM emr_patients_b
  ) AS raw
)
SELECT * FROM src
