-- gold row counts after every extract
WITH RECURSIVE nodes AS (
  SELECT * FROM icd_nodes QUALIFY ROW_NUMBER() OVER (
    PARTITION BY extract_date, url ORDER BY code DESC NULLS LAST, title DESC NULLS LAST, child DESC NULLS LAST, class_kind DESC) = 1
),
edges AS (
  SELECT DISTINCT extract_date, url AS parent, unnest(child) AS url FROM nodes WHERE child IS NOT NULL
),
reach(extract_date, url) AS (
  SELECT DISTINCT extract_date, url FROM nodes WHERE class_kind = 'root'
  UNION
  SELECT e.extract_date, e.url FROM reach r JOIN edges e ON e.extract_date = r.extract_date AND e.parent = r.url
),
leaves AS (
  SELECT DISTINCT n.extract_date, n.url, n.code AS icd_code, COALESCE(n.title['@value'], '') AS code_description
  FROM nodes n SEMI JOIN reach r ON r.extract_date = n.extract_date AND r.url = n.url
  WHERE n.child IS NULL AND n.code IS NOT NULL AND n.title IS NOT NULL
),
per_release AS (
  SELECT extract_date, icd_code, MAX(code_description) AS code_description FROM leaves GROUP BY ALL
),
icd_steps AS (
  SELECT *, LAG(code_description) OVER (PARTITION BY icd_code ORDER BY extract_date) AS prev,
    ROW_NUMBER() OVER (PARTITION BY icd_code ORDER BY extract_date) AS n,
    ROW_NUMBER() OVER (PARTITION BY icd_code ORDER BY extract_date DESC) AS back
  FROM per_release
),
silver_icd AS (
  SELECT icd_code, 'ICD-10' AS icd_code_type,
    MAX(code_description) FILTER (WHERE back = 1) AS code_description,
    MIN(extract_date) AS inserted_date,
    MAX(extract_date) FILTER (WHERE n = 1 OR prev IS DISTINCT FROM code_description) AS updated_date,
    TRUE AS is_current_flag
  FROM icd_steps GROUP BY icd_code
),
dim_icd AS (
  SELECT DISTINCT icd_code, icd_code_type, code_description,
    (SELECT CAST(MAX(extract_date) AS TIMESTAMP) FROM icd_nodes) AS refreshed_at
  FROM silver_icd WHERE is_current_flag
),
src AS (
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
),
fact AS (
  SELECT TransactionID, SRC_TransactionID, EncounterID, PatientID || '-' || datasource AS FK_PatientID,
    CASE WHEN datasource = 'hos-a' THEN 'H1-' ELSE 'H2-' END || ProviderID AS FK_ProviderID,
    DeptID || '-' || datasource AS FK_DeptID, ICDCode, ProcedureCode, VisitType, ServiceDate, PaidDate,
    Amount, PaidAmount, AmountType, ClaimID, datasource,
    (SELECT CAST(MAX(extract_date) AS TIMESTAMP) FROM emr_transactions) AS refreshed_at
  FROM history WHERE is_current AND NOT is_quarantined
),
pat_src AS (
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
providers AS (
  SELECT DISTINCT ProviderID, FirstName, LastName, Specialization, DeptID, CASE WHEN regexp_full_match(NPI, '[+-]?[0-9]+') THEN TRY_CAST(NPI AS BIGINT) END AS NPI, datasource,
    (ProviderID IS NULL OR DeptID IS NULL OR (NPI IS NOT NULL AND (CASE WHEN regexp_full_match(NPI, '[+-]?[0-9]+') THEN TRY_CAST(NPI AS BIGINT) END) IS NULL)) AS is_quarantined
  FROM emr_providers
),
dim_provider AS (
  SELECT ProviderID, FirstName, LastName, DeptID || '-' || datasource AS DeptID, NPI, datasource
  FROM providers WHERE NOT is_quarantined
),
departments AS (
  SELECT DeptID || '-' || datasource AS Dept_Id, DeptID AS SRC_Dept_Id, Name, datasource,
    (DeptID IS NULL OR Name IS NULL) AS is_quarantined
  FROM emr_departments
),
dim_department AS (
  SELECT DISTINCT Dept_Id, SRC_Dept_Id, Name, datasource FROM departments WHERE NOT is_quarantined
),
cpt_src AS (
  SELECT CPT_Codes AS cpt_codes, Procedure_Code_Category AS procedure_code_category,
    Procedure_Code_Descriptions AS procedure_code_descriptions, Code_Status AS code_status,
    (CPT_Codes IS NULL OR Procedure_Code_Descriptions IS NULL) AS is_quarantined, extract_date
  FROM cpt_feed
),
cpt_winners AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY extract_date, cpt_codes ORDER BY CAST(cpt_codes AS VARCHAR) DESC NULLS LAST, CAST(procedure_code_category AS VARCHAR) DESC NULLS LAST, CAST(procedure_code_descriptions AS VARCHAR) DESC NULLS LAST, CAST(code_status AS VARCHAR) DESC NULLS LAST, CAST(is_quarantined AS VARCHAR) DESC NULLS LAST) AS rn
    FROM cpt_src WHERE cpt_codes IS NOT NULL
  ) WHERE rn = 1
),
cpt_flagged AS (
  SELECT *, (ROW_NUMBER() OVER w = 1 OR (LAG(procedure_code_category) OVER w IS DISTINCT FROM procedure_code_category) OR (LAG(procedure_code_descriptions) OVER w IS DISTINCT FROM procedure_code_descriptions) OR (LAG(code_status) OVER w IS DISTINCT FROM code_status) OR (LAG(is_quarantined) OVER w IS DISTINCT FROM is_quarantined)) AS changed
  FROM cpt_winners
  WINDOW w AS (PARTITION BY cpt_codes ORDER BY extract_date)
),
cpt_versions AS (
  SELECT *, LEAD(extract_date) OVER (PARTITION BY cpt_codes ORDER BY extract_date) AS next_change
  FROM cpt_flagged WHERE changed
),
cpt_null_keys AS (
  SELECT cpt_codes, procedure_code_category, procedure_code_descriptions, code_status, is_quarantined, MIN(extract_date) AS extract_date
  FROM cpt_src WHERE cpt_codes IS NULL
  GROUP BY ALL
),
cpt_history AS (
  SELECT cpt_codes, procedure_code_category, procedure_code_descriptions, code_status, is_quarantined,
    CAST(extract_date AS TIMESTAMP) AS audit_insertdate,
    CASE WHEN next_change IS NULL THEN CAST(extract_date AS TIMESTAMP) ELSE CAST(next_change AS TIMESTAMP) END AS audit_modifieddate,
    next_change IS NULL AS is_current
  FROM cpt_versions
  UNION ALL
  SELECT cpt_codes, procedure_code_category, procedure_code_descriptions, code_status, is_quarantined, CAST(extract_date AS TIMESTAMP) AS audit_insertdate, CAST(extract_date AS TIMESTAMP) AS audit_modifieddate, TRUE AS is_current
  FROM cpt_null_keys
),
dim_cpt_code AS (SELECT * FROM cpt_history WHERE is_current AND NOT is_quarantined),
npi_hits AS (
  SELECT x.extract_date, s.number FROM (SELECT DISTINCT extract_date FROM npi_search) x,
  LATERAL (SELECT DISTINCT number FROM npi_search s WHERE s.extract_date = x.extract_date AND s.state = 'NV'
           AND lower(trim(s.city)) = 'eldale' ORDER BY number LIMIT 20) s
),
npi_docs AS (
  SELECT d.* FROM npi_details d JOIN npi_hits h ON d.extract_date = h.extract_date AND d.number = h.number
  WHERE d.status_code = 200
),
npi_el AS (SELECT extract_date, unnest(results) AS r FROM npi_docs),
npi_rows AS (
  SELECT DISTINCT
    COALESCE(CAST(r.number AS VARCHAR), '') AS npi_id,
    COALESCE(CASE WHEN r.enumeration_type = 'NPI-1' THEN r.basic.first_name ELSE r.basic.authorized_official_first_name END, '') AS first_name,
    COALESCE(CASE WHEN r.enumeration_type = 'NPI-1' THEN r.basic.last_name ELSE r.basic.authorized_official_last_name END, '') AS last_name,
    COALESCE(r.basic.authorized_official_title_or_position, '') AS position,
    COALESCE(r.basic.organization_name, '') AS organisation_name,
    COALESCE(r.basic.last_updated, '') AS last_updated,
    extract_date
  FROM npi_el
),
npi_src AS (
  SELECT * FROM npi_rows
),
npi_winners AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY extract_date, npi_id ORDER BY last_updated DESC NULLS LAST, CAST(npi_id AS VARCHAR) DESC NULLS LAST, CAST(first_name AS VARCHAR) DESC NULLS LAST, CAST(last_name AS VARCHAR) DESC NULLS LAST, CAST(position AS VARCHAR) DESC NULLS LAST, CAST(organisation_name AS VARCHAR) DESC NULLS LAST, CAST(last_updated AS VARCHAR) DESC NULLS LAST) AS rn
    FROM npi_src WHERE npi_id IS NOT NULL
  ) WHERE rn = 1
),
npi_flagged AS (
  SELECT *, (ROW_NUMBER() OVER w = 1 OR (LAG(first_name) OVER w IS DISTINCT FROM first_name) OR (LAG(last_name) OVER w IS DISTINCT FROM last_name) OR (LAG(position) OVER w IS DISTINCT FROM position) OR (LAG(organisation_name) OVER w IS DISTINCT FROM organisation_name) OR (LAG(last_updated) OVER w IS DISTINCT FROM last_updated)) AS changed
  FROM npi_winners
  WINDOW w AS (PARTITION BY npi_id ORDER BY extract_date)
),
npi_versions AS (
  SELECT *, LEAD(extract_date) OVER (PARTITION BY npi_id ORDER BY extract_date) AS next_change
  FROM npi_flagged WHERE changed
),
npi_null_keys AS (
  SELECT npi_id, first_name, last_name, position, organisation_name, last_updated, MIN(extract_date) AS extract_date
  FROM npi_src WHERE npi_id IS NULL
  GROUP BY ALL
),
npi_history AS (
  SELECT npi_id, first_name, last_name, position, organisation_name, last_updated,
    extract_date AS inserted_date,
    CASE WHEN next_change IS NULL THEN extract_date ELSE next_change END AS updated_date,
    next_change IS NULL AS is_current_flag
  FROM npi_versions
  UNION ALL
  SELECT npi_id, first_name, last_name, position, organisation_name, last_updated, extract_date AS inserted_date, extract_date AS updated_date, TRUE AS is_current_flag
  FROM npi_null_keys
)
SELECT 'dim_patient' AS table_name, COUNT(*) AS row_count FROM dim_patient
UNION ALL SELECT 'dim_provider', COUNT(*) FROM dim_provider
UNION ALL SELECT 'dim_department', COUNT(*) FROM dim_department
UNION ALL SELECT 'dim_cpt_code', COUNT(*) FROM dim_cpt_code
UNION ALL SELECT 'dim_icd', COUNT(*) FROM dim_icd
UNION ALL SELECT 'dim_npi', COUNT(*) FROM npi_history WHERE is_current_flag
UNION ALL SELECT 'fact_transactions', COUNT(*) FROM fact
