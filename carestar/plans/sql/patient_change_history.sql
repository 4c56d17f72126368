-- columns changed by each new patient version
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
),
winners AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY extract_date, Patient_Key ORDER BY SRC_ModifiedDate DESC NULLS LAST, CAST(Patient_Key AS VARCHAR) DESC NULLS LAST, CAST(SRC_PatientID AS VARCHAR) DESC NULLS LAST, CAST(FirstName AS VARCHAR) DESC NULLS LAST, CAST(LastName AS VARCHAR) DESC NULLS LAST, CAST(MiddleName AS VARCHAR) DESC NULLS LAST, CAST(SSN AS VARCHAR) DESC NULLS LAST, CAST(PhoneNumber AS VARCHAR) DESC NULLS LAST, CAST(Gender AS VARCHAR) DESC NULLS LAST, CAST(DOB AS VARCHAR) DESC NULLS LAST, CAST(Address AS VARCHAR) DESC NULLS LAST, CAST(SRC_ModifiedDate AS VARCHAR) DESC NULLS LAST, CAST(datasource AS VARCHAR) DESC NULLS LAST, CAST(is_quarantined AS VARCHAR) DESC NULLS LAST) AS rn
    FROM src WHERE Patient_Key IS NOT NULL
  ) WHERE rn = 1
),
flagged AS (
  SELECT *, (ROW_NUMBER() OVER w = 1 OR (LAG(Patient_Key) OVER w IS DISTINCT FROM Patient_Key) OR (LAG(SRC_PatientID) OVER w IS DISTINCT FROM SRC_PatientID) OR (LAG(FirstName) OVER w IS DISTINCT FROM FirstName) OR (LAG(LastName) OVER w IS DISTINCT FROM LastName) OR (LAG(MiddleName) OVER w IS DISTINCT FROM MiddleName) OR (LAG(SSN) OVER w IS DISTINCT FROM SSN) OR (LAG(PhoneNumber) OVER w IS DISTINCT FROM PhoneNumber) OR (LAG(Gender) OVER w IS DISTINCT FROM Gender) OR (LAG(DOB) OVER w IS DISTINCT FROM DOB) OR (LAG(Address) OVER w IS DISTINCT FROM Address) OR (LAG(SRC_ModifiedDate) OVER w IS DISTINCT FROM SRC_ModifiedDate) OR (LAG(datasource) OVER w IS DISTINCT FROM datasource) OR (LAG(is_quarantined) OVER w IS DISTINCT FROM is_quarantined)) AS changed
  FROM winners
  WINDOW w AS (PARTITION BY Patient_Key ORDER BY extract_date)
),
versions AS (
  SELECT *, LEAD(extract_date) OVER (PARTITION BY Patient_Key ORDER BY extract_date) AS next_change
  FROM flagged WHERE changed
),
null_keys AS (
  SELECT Patient_Key, SRC_PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address, SRC_ModifiedDate, datasource, is_quarantined, MIN(extract_date) AS extract_date
  FROM src WHERE Patient_Key IS NULL
  GROUP BY ALL
),
history AS (
  SELECT Patient_Key, SRC_PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address, SRC_ModifiedDate, datasource, is_quarantined,
    CAST(extract_date AS TIMESTAMP) AS inserted_date,
    CASE WHEN next_change IS NULL THEN CAST(extract_date AS TIMESTAMP) ELSE CAST(next_change AS TIMESTAMP) END AS modified_date,
    next_change IS NULL AS is_current
  FROM versions
  UNION ALL
  SELECT Patient_Key, SRC_PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address, SRC_ModifiedDate, datasource, is_quarantined, CAST(extract_date AS TIMESTAMP) AS inserted_date, CAST(extract_date AS TIMESTAMP) AS modified_date, TRUE AS is_current
  FROM null_keys
),
steps AS (
  SELECT *, ROW_NUMBER() OVER w AS n,
    LAG(FirstName) OVER w AS p_FirstName, LAG(LastName) OVER w AS p_LastName, LAG(MiddleName) OVER w AS p_MiddleName, LAG(SSN) OVER w AS p_SSN, LAG(PhoneNumber) OVER w AS p_PhoneNumber, LAG(Gender) OVER w AS p_Gender, LAG(DOB) OVER w AS p_DOB, LAG(Address) OVER w AS p_Address, LAG(SRC_ModifiedDate) OVER w AS p_SRC_ModifiedDate, LAG(is_quarantined) OVER w AS p_is_quarantined
  FROM history WHERE Patient_Key IS NOT NULL
  WINDOW w AS (PARTITION BY Patient_Key ORDER BY inserted_date)
)
SELECT Patient_Key, inserted_date AS changed_at, list_sort(list_filter([CASE WHEN FirstName IS DISTINCT FROM p_FirstName THEN 'FirstName' END, CASE WHEN LastName IS DISTINCT FROM p_LastName THEN 'LastName' END, CASE WHEN MiddleName IS DISTINCT FROM p_MiddleName THEN 'MiddleName' END, CASE WHEN SSN IS DISTINCT FROM p_SSN THEN 'SSN' END, CASE WHEN PhoneNumber IS DISTINCT FROM p_PhoneNumber THEN 'PhoneNumber' END, CASE WHEN Gender IS DISTINCT FROM p_Gender THEN 'Gender' END, CASE WHEN DOB IS DISTINCT FROM p_DOB THEN 'DOB' END, CASE WHEN Address IS DISTINCT FROM p_Address THEN 'Address' END, CASE WHEN SRC_ModifiedDate IS DISTINCT FROM p_SRC_ModifiedDate THEN 'SRC_ModifiedDate' END, CASE WHEN is_quarantined IS DISTINCT FROM p_is_quarantined THEN 'is_quarantined' END], lambda x: x IS NOT NULL)) AS changed_columns
FROM steps WHERE n > 1
