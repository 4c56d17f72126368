-- hos-a and hos-b patients sharing social security number and birth date
WITH pat_src AS (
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
),
pat_winners AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY extract_date, Patient_Key ORDER BY SRC_ModifiedDate DESC NULLS LAST, CAST(Patient_Key AS VARCHAR) DESC NULLS LAST, CAST(SRC_PatientID AS VARCHAR) DESC NULLS LAST, CAST(FirstName AS VARCHAR) DESC NULLS LAST, CAST(LastName AS VARCHAR) DESC NULLS LAST, CAST(MiddleName AS VARCHAR) DESC NULLS LAST, CAST(SSN AS VARCHAR) DESC NULLS LAST, CAST(PhoneNumber AS VARCHAR) DESC NULLS LAST, CAST(Gender AS VARCHAR) DESC NULLS LAST, CAST(DOB AS VARCHAR) DESC NULLS LAST, CAST(Address AS VARCHAR) DESC NULLS LAST, CAST(SRC_ModifiedDate AS VARCHAR) DESC NULLS LAST, CAST(datasource AS VARCHAR) DESC NULLS LAST, CAST(is_quarantined AS VARCHAR) DESC NULLS LAST) AS rn
    FROM pat_src WHERE Patient_Key IS NOT NULL
  ) WHERE rn = 1
),
pat_flagged AS (
  SELECT *, (ROW_NUMBER() OVER w = 1 OR (LAG(Patient_Key) OVER w IS DISTINCT FROM Patient_Key) OR (LAG(SRC_PatientID) OVER w IS DISTINCT FROM SRC_PatientID) OR (LAG(FirstName) OVER w IS DISTINCT FROM FirstName) OR (LAG(LastName) OVER w IS DISTINCT FROM LastName) OR (LAG(MiddleName) OVER w IS DISTINCT FROM MiddleName) OR (LAG(SSN) OVER w IS DISTINCT FROM SSN) OR (LAG(PhoneNumber) OVER w IS DISTINCT FROM PhoneNumber) OR (LAG(Gender) OVER w IS DISTINCT FROM Gender) OR (LAG(DOB) OVER w IS DISTINCT FROM DOB) OR (LAG(Address) OVER w IS DISTINCT FROM Address) OR (LAG(SRC_ModifiedDate) OVER w IS DISTINCT FROM SRC_ModifiedDate) OR (LAG(datasource) OVER w IS DISTINCT FROM datasource) OR (LAG(is_quarantined) OVER w IS DISTINCT FROM is_quarantined)) AS changed
  FROM pat_winners
  WINDOW w AS (PARTITION BY Patient_Key ORDER BY extract_date)
),
pat_versions AS (
  SELECT *, LEAD(extract_date) OVER (PARTITION BY Patient_Key ORDER BY extract_date) AS next_change
  FROM pat_flagged WHERE changed
),
pat_null_keys AS (
  SELECT Patient_Key, SRC_PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address, SRC_ModifiedDate, datasource, is_quarantined, MIN(extract_date) AS extract_date
  FROM pat_src WHERE Patient_Key IS NULL
  GROUP BY ALL
),
pat_history AS (
  SELECT Patient_Key, SRC_PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address, SRC_ModifiedDate, datasource, is_quarantined,
    CAST(extract_date AS TIMESTAMP) AS inserted_date,
    CASE WHEN next_change IS NULL THEN CAST(extract_date AS TIMESTAMP) ELSE CAST(next_change AS TIMESTAMP) END AS modified_date,
    next_change IS NULL AS is_current
  FROM pat_versions
  UNION ALL
  SELECT Patient_Key, SRC_PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address, SRC_ModifiedDate, datasource, is_quarantined, CAST(extract_date AS TIMESTAMP) AS inserted_date, CAST(extract_date AS TIMESTAMP) AS modified_date, TRUE AS is_current
  FROM pat_null_keys
),
dim_patient AS (
  SELECT Patient_Key AS patient_key, SRC_PatientID AS src_patientid, FirstName AS firstname, LastName AS lastname,
    MiddleName AS middlename, SSN AS ssn, PhoneNumber AS phonenumber, Gender AS gender, DOB AS dob,
    Address AS address, datasource
  FROM pat_history WHERE is_current AND NOT is_quarantined
),
k AS (SELECT patient_key, datasource, lastname, regexp_replace(ssn, '[\s-]', '', 'g') AS s, dob FROM dim_patient
      WHERE regexp_replace(ssn, '[\s-]', '', 'g') <> '' AND dob IS NOT NULL)
SELECT a.patient_key AS patient_key_a, b.patient_key AS patient_key_b,
  COALESCE(lower(trim(nfc_normalize(a.lastname))) = lower(trim(nfc_normalize(b.lastname))), FALSE) AS same_last_name
FROM k a JOIN k b ON a.s = b.s AND a.dob = b.dob WHERE a.datasource = 'hos-a' AND b.datasource = 'hos-b'
