-- violations of the hospitals' declared source tables
WITH pa AS (SELECT *, 'hos-a' AS datasource FROM emr_patients_a), pb AS (SELECT *, 'hos-b' AS datasource FROM emr_patients_b)
SELECT 'patients' AS table_name, datasource, 'not_null' AS rule, 'PatientID' AS column_name, COUNT(*) FILTER (WHERE PatientID IS NULL) AS violations FROM pa GROUP BY datasource
UNION ALL
SELECT 'patients', datasource, 'max_length', 'PatientID', COUNT(*) FILTER (WHERE length(PatientID) > 50) FROM pa GROUP BY datasource
UNION ALL
SELECT 'patients' AS table_name, datasource, 'not_null' AS rule, 'FirstName' AS column_name, COUNT(*) FILTER (WHERE FirstName IS NULL) AS violations FROM pa GROUP BY datasource
UNION ALL
SELECT 'patients', datasource, 'max_length', 'FirstName', COUNT(*) FILTER (WHERE length(FirstName) > 50) FROM pa GROUP BY datasource
UNION ALL
SELECT 'patients' AS table_name, datasource, 'not_null' AS rule, 'LastName' AS column_name, COUNT(*) FILTER (WHERE LastName IS NULL) AS violations FROM pa GROUP BY datasource
UNION ALL
SELECT 'patients', datasource, 'max_length', 'LastName', COUNT(*) FILTER (WHERE length(LastName) > 50) FROM pa GROUP BY datasource
UNION ALL
SELECT 'patients' AS table_name, datasource, 'not_null' AS rule, 'MiddleName' AS column_name, COUNT(*) FILTER (WHERE MiddleName IS NULL) AS violations FROM pa GROUP BY datasource
UNION ALL
SELECT 'patients', datasource, 'max_length', 'MiddleName', COUNT(*) FILTER (WHERE length(MiddleName) > 50) FROM pa GROUP BY datasource
UNION ALL
SELECT 'patients' AS table_name, datasource, 'not_null' AS rule, 'SSN' AS column_name, COUNT(*) FILTER (WHERE SSN IS NULL) AS violations FROM pa GROUP BY datasource
UNION ALL
SELECT 'patients', datasource, 'max_length', 'SSN', COUNT(*) FILTER (WHERE length(SSN) > 50) FROM pa GROUP BY datasource
UNION ALL
SELECT 'patients' AS table_name, datasource, 'not_null' AS rule, 'PhoneNumber' AS column_name, COUNT(*) FILTER (WHERE PhoneNumber IS NULL) AS violations FROM pa GROUP BY datasource
UNION ALL
SELECT 'patients', datasource, 'max_length', 'PhoneNumber', COUNT(*) FILTER (WHERE length(PhoneNumber) > 50) FROM pa GROUP BY datasource
UNION ALL
SELECT 'patients' AS table_name, datasource, 'not_null' AS rule, 'Gender' AS column_name, COUNT(*) FILTER (WHERE Gender IS NULL) AS violations FROM pa GROUP BY datasource
UNION ALL
SELECT 'patients', datasource, 'max_length', 'Gender', COUNT(*) FILTER (WHERE length(Gender) > 50) FROM pa GROUP BY datasource
UNION ALL
SELECT 'patients' AS table_name, datasource, 'not_null' AS rule, 'DOB' AS column_name, COUNT(*) FILTER (WHERE DOB IS NULL) AS violations FROM pa GROUP BY datasource
UNION ALL
SELECT 'patients', datasource, 'type', 'DOB', COUNT(*) FILTER (WHERE DOB IS NOT NULL AND NOT (CASE WHEN regexp_full_match(trim(DOB), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(DOB) AS DATE) END) IS NOT NULL) FROM pa GROUP BY datasource
UNION ALL
SELECT 'patients' AS table_name, datasource, 'not_null' AS rule, 'Address' AS column_name, COUNT(*) FILTER (WHERE Address IS NULL) AS violations FROM pa GROUP BY datasource
UNION ALL
SELECT 'patients', datasource, 'max_length', 'Address', COUNT(*) FILTER (WHERE length(Address) > 100) FROM pa GROUP BY datasource
UNION ALL
SELECT 'patients' AS table_name, datasource, 'not_null' AS rule, 'ModifiedDate' AS column_name, COUNT(*) FILTER (WHERE ModifiedDate IS NULL) AS violations FROM pa GROUP BY datasource
UNION ALL
SELECT 'patients', datasource, 'type', 'ModifiedDate', COUNT(*) FILTER (WHERE ModifiedDate IS NOT NULL AND NOT (CASE WHEN regexp_full_match(trim(ModifiedDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(ModifiedDate) AS DATE) END) IS NOT NULL) FROM pa GROUP BY datasource
UNION ALL
SELECT 'patients', s.datasource, 'primary_key', 'PatientID', COALESCE(SUM(d.n), 0) FROM (SELECT DISTINCT datasource FROM pa) s
  LEFT JOIN (SELECT datasource, COUNT(*) AS n FROM pa WHERE PatientID IS NOT NULL GROUP BY datasource, extract_date, PatientID HAVING COUNT(*) > 1) d ON s.datasource = d.datasource GROUP BY s.datasource
UNION ALL
SELECT 'patients' AS table_name, datasource, 'not_null' AS rule, 'ID' AS column_name, COUNT(*) FILTER (WHERE ID IS NULL) AS violations FROM pb GROUP BY datasource
UNION ALL
SELECT 'patients', datasource, 'max_length', 'ID', COUNT(*) FILTER (WHERE length(ID) > 50) FROM pb GROUP BY datasource
UNION ALL
SELECT 'patients' AS table_name, datasource, 'not_null' AS rule, 'F_Name' AS column_name, COUNT(*) FILTER (WHERE F_Name IS NULL) AS violations FROM pb GROUP BY datasource
UNION ALL
SELECT 'patients', datasource, 'max_length', 'F_Name', COUNT(*) FILTER (WHERE length(F_Name) > 50) FROM pb GROUP BY datasource
UNION ALL
SELECT 'patients' AS table_name, datasource, 'not_null' AS rule, 'L_Name' AS column_name, COUNT(*) FILTER (WHERE L_Name IS NULL) AS violations FROM pb GROUP BY datasource
UNION ALL
SELECT 'patients', datasource, 'max_length', 'L_Name', COUNT(*) FILTER (WHERE length(L_Name) > 50) FROM pb GROUP BY datasource
UNION ALL
SELECT 'patients' AS table_name, datasource, 'not_null' AS rule, 'M_Name' AS column_name, COUNT(*) FILTER (WHERE M_Name IS NULL) AS violations FROM pb GROUP BY datasource
UNION ALL
SELECT 'patients', datasource, 'max_length', 'M_Name', COUNT(*) FILTER (WHERE length(M_Name) > 50) FROM pb GROUP BY datasource
UNION ALL
SELECT 'patients' AS table_name, datasource, 'not_null' AS rule, 'SSN' AS column_name, COUNT(*) FILTER (WHERE SSN IS NULL) AS violations FROM pb GROUP BY datasource
UNION ALL
SELECT 'patients', datasource, 'max_length', 'SSN', COUNT(*) FILTER (WHERE length(SSN) > 50) FROM pb GROUP BY datasource
UNION ALL
SELECT 'patients' AS table_name, datasource, 'not_null' AS rule, 'PhoneNumber' AS column_name, COUNT(*) FILTER (WHERE PhoneNumber IS NULL) AS violations FROM pb GROUP BY datasource
UNION ALL
SELECT 'patients', datasource, 'max_length', 'PhoneNumber', COUNT(*) FILTER (WHERE length(PhoneNumber) > 50) FROM pb GROUP BY datasource
UNION ALL
SELECT 'patients' AS table_name, datasource, 'not_null' AS rule, 'Gender' AS column_name, COUNT(*) FILTER (WHERE Gender IS NULL) AS violations FROM pb GROUP BY datasource
UNION ALL
SELECT 'patients', datasource, 'max_length', 'Gender', COUNT(*) FILTER (WHERE length(Gender) > 50) FROM pb GROUP BY datasource
UNION ALL
SELECT 'patients' AS table_name, datasource, 'not_null' AS rule, 'DOB' AS column_name, COUNT(*) FILTER (WHERE DOB IS NULL) AS violations FROM pb GROUP BY datasource
UNION ALL
SELECT 'patients', datasource, 'type', 'DOB', COUNT(*) FILTER (WHERE DOB IS NOT NULL AND NOT (CASE WHEN regexp_full_match(trim(DOB), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(DOB) AS DATE) END) IS NOT NULL) FROM pb GROUP BY datasource
UNION ALL
SELECT 'patients' AS table_name, datasource, 'not_null' AS rule, 'Address' AS column_name, COUNT(*) FILTER (WHERE Address IS NULL) AS violations FROM pb GROUP BY datasource
UNION ALL
SELECT 'patients', datasource, 'max_length', 'Address', COUNT(*) FILTER (WHERE length(Address) > 100) FROM pb GROUP BY datasource
UNION ALL
SELECT 'patients' AS table_name, datasource, 'not_null' AS rule, 'Updated_Date' AS column_name, COUNT(*) FILTER (WHERE Updated_Date IS NULL) AS violations FROM pb GROUP BY datasource
UNION ALL
SELECT 'patients', datasource, 'type', 'Updated_Date', COUNT(*) FILTER (WHERE Updated_Date IS NOT NULL AND NOT (CASE WHEN regexp_full_match(trim(Updated_Date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(Updated_Date) AS DATE) END) IS NOT NULL) FROM pb GROUP BY datasource
UNION ALL
SELECT 'patients', s.datasource, 'primary_key', 'ID', COALESCE(SUM(d.n), 0) FROM (SELECT DISTINCT datasource FROM pb) s
  LEFT JOIN (SELECT datasource, COUNT(*) AS n FROM pb WHERE ID IS NOT NULL GROUP BY datasource, extract_date, ID HAVING COUNT(*) > 1) d ON s.datasource = d.datasource GROUP BY s.datasource
UNION ALL
SELECT 'encounters' AS table_name, datasource, 'not_null' AS rule, 'EncounterID' AS column_name, COUNT(*) FILTER (WHERE EncounterID IS NULL) AS violations FROM emr_encounters GROUP BY datasource
UNION ALL
SELECT 'encounters', datasource, 'max_length', 'EncounterID', COUNT(*) FILTER (WHERE length(EncounterID) > 50) FROM emr_encounters GROUP BY datasource
UNION ALL
SELECT 'encounters' AS table_name, datasource, 'not_null' AS rule, 'PatientID' AS column_name, COUNT(*) FILTER (WHERE PatientID IS NULL) AS violations FROM emr_encounters GROUP BY datasource
UNION ALL
SELECT 'encounters', datasource, 'max_length', 'PatientID', COUNT(*) FILTER (WHERE length(PatientID) > 50) FROM emr_encounters GROUP BY datasource
UNION ALL
SELECT 'encounters' AS table_name, datasource, 'not_null' AS rule, 'EncounterDate' AS column_name, COUNT(*) FILTER (WHERE EncounterDate IS NULL) AS violations FROM emr_encounters GROUP BY datasource
UNION ALL
SELECT 'encounters', datasource, 'type', 'EncounterDate', COUNT(*) FILTER (WHERE EncounterDate IS NOT NULL AND NOT (CASE WHEN regexp_full_match(trim(EncounterDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(EncounterDate) AS DATE) END) IS NOT NULL) FROM emr_encounters GROUP BY datasource
UNION ALL
SELECT 'encounters' AS table_name, datasource, 'not_null' AS rule, 'EncounterType' AS column_name, COUNT(*) FILTER (WHERE EncounterType IS NULL) AS violations FROM emr_encounters GROUP BY datasource
UNION ALL
SELECT 'encounters', datasource, 'max_length', 'EncounterType', COUNT(*) FILTER (WHERE length(EncounterType) > 50) FROM emr_encounters GROUP BY datasource
UNION ALL
SELECT 'encounters' AS table_name, datasource, 'not_null' AS rule, 'ProviderID' AS column_name, COUNT(*) FILTER (WHERE ProviderID IS NULL) AS violations FROM emr_encounters GROUP BY datasource
UNION ALL
SELECT 'encounters', datasource, 'max_length', 'ProviderID', COUNT(*) FILTER (WHERE length(ProviderID) > 50) FROM emr_encounters GROUP BY datasource
UNION ALL
SELECT 'encounters' AS table_name, datasource, 'not_null' AS rule, 'DepartmentID' AS column_name, COUNT(*) FILTER (WHERE DepartmentID IS NULL) AS violations FROM emr_encounters GROUP BY datasource
UNION ALL
SELECT 'encounters', datasource, 'max_length', 'DepartmentID', COUNT(*) FILTER (WHERE length(DepartmentID) > 50) FROM emr_encounters GROUP BY datasource
UNION ALL
SELECT 'encounters' AS table_name, datasource, 'not_null' AS rule, 'ProcedureCode' AS column_name, COUNT(*) FILTER (WHERE ProcedureCode IS NULL) AS violations FROM emr_encounters GROUP BY datasource
UNION ALL
SELECT 'encounters', datasource, 'type', 'ProcedureCode', COUNT(*) FILTER (WHERE ProcedureCode IS NOT NULL AND NOT (CASE WHEN regexp_full_match(trim(ProcedureCode), '[+-]?[0-9]+') THEN TRY_CAST(trim(ProcedureCode) AS INTEGER) END) IS NOT NULL) FROM emr_encounters GROUP BY datasource
UNION ALL
SELECT 'encounters' AS table_name, datasource, 'not_null' AS rule, 'InsertedDate' AS column_name, COUNT(*) FILTER (WHERE InsertedDate IS NULL) AS violations FROM emr_encounters GROUP BY datasource
UNION ALL
SELECT 'encounters', datasource, 'type', 'InsertedDate', COUNT(*) FILTER (WHERE InsertedDate IS NOT NULL AND NOT (CASE WHEN regexp_full_match(trim(InsertedDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(InsertedDate) AS DATE) END) IS NOT NULL) FROM emr_encounters GROUP BY datasource
UNION ALL
SELECT 'encounters' AS table_name, datasource, 'not_null' AS rule, 'ModifiedDate' AS column_name, COUNT(*) FILTER (WHERE ModifiedDate IS NULL) AS violations FROM emr_encounters GROUP BY datasource
UNION ALL
SELECT 'encounters', datasource, 'type', 'ModifiedDate', COUNT(*) FILTER (WHERE ModifiedDate IS NOT NULL AND NOT (CASE WHEN regexp_full_match(trim(ModifiedDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(ModifiedDate) AS DATE) END) IS NOT NULL) FROM emr_encounters GROUP BY datasource
UNION ALL
SELECT 'encounters', s.datasource, 'primary_key', 'EncounterID', COALESCE(SUM(d.n), 0) FROM (SELECT DISTINCT datasource FROM emr_encounters) s
  LEFT JOIN (SELECT datasource, COUNT(*) AS n FROM emr_encounters WHERE EncounterID IS NOT NULL GROUP BY datasource, extract_date, EncounterID HAVING COUNT(*) > 1) d ON s.datasource = d.datasource GROUP BY s.datasource
UNION ALL
SELECT 'transactions' AS table_name, datasource, 'not_null' AS rule, 'TransactionID' AS column_name, COUNT(*) FILTER (WHERE TransactionID IS NULL) AS violations FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions', datasource, 'max_length', 'TransactionID', COUNT(*) FILTER (WHERE length(TransactionID) > 50) FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions' AS table_name, datasource, 'not_null' AS rule, 'EncounterID' AS column_name, COUNT(*) FILTER (WHERE EncounterID IS NULL) AS violations FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions', datasource, 'max_length', 'EncounterID', COUNT(*) FILTER (WHERE length(EncounterID) > 50) FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions' AS table_name, datasource, 'not_null' AS rule, 'PatientID' AS column_name, COUNT(*) FILTER (WHERE PatientID IS NULL) AS violations FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions', datasource, 'max_length', 'PatientID', COUNT(*) FILTER (WHERE length(PatientID) > 50) FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions' AS table_name, datasource, 'not_null' AS rule, 'ProviderID' AS column_name, COUNT(*) FILTER (WHERE ProviderID IS NULL) AS violations FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions', datasource, 'max_length', 'ProviderID', COUNT(*) FILTER (WHERE length(ProviderID) > 50) FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions' AS table_name, datasource, 'not_null' AS rule, 'DeptID' AS column_name, COUNT(*) FILTER (WHERE DeptID IS NULL) AS violations FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions', datasource, 'max_length', 'DeptID', COUNT(*) FILTER (WHERE length(DeptID) > 50) FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions' AS table_name, datasource, 'not_null' AS rule, 'VisitDate' AS column_name, COUNT(*) FILTER (WHERE VisitDate IS NULL) AS violations FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions', datasource, 'type', 'VisitDate', COUNT(*) FILTER (WHERE VisitDate IS NOT NULL AND NOT (CASE WHEN regexp_full_match(trim(VisitDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(VisitDate) AS DATE) END) IS NOT NULL) FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions' AS table_name, datasource, 'not_null' AS rule, 'ServiceDate' AS column_name, COUNT(*) FILTER (WHERE ServiceDate IS NULL) AS violations FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions', datasource, 'type', 'ServiceDate', COUNT(*) FILTER (WHERE ServiceDate IS NOT NULL AND NOT (CASE WHEN regexp_full_match(trim(ServiceDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(ServiceDate) AS DATE) END) IS NOT NULL) FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions' AS table_name, datasource, 'not_null' AS rule, 'PaidDate' AS column_name, COUNT(*) FILTER (WHERE PaidDate IS NULL) AS violations FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions', datasource, 'type', 'PaidDate', COUNT(*) FILTER (WHERE PaidDate IS NOT NULL AND NOT (CASE WHEN regexp_full_match(trim(PaidDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(PaidDate) AS DATE) END) IS NOT NULL) FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions' AS table_name, datasource, 'not_null' AS rule, 'VisitType' AS column_name, COUNT(*) FILTER (WHERE VisitType IS NULL) AS violations FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions', datasource, 'max_length', 'VisitType', COUNT(*) FILTER (WHERE length(VisitType) > 50) FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions' AS table_name, datasource, 'not_null' AS rule, 'Amount' AS column_name, COUNT(*) FILTER (WHERE Amount IS NULL) AS violations FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions', datasource, 'type', 'Amount', COUNT(*) FILTER (WHERE Amount IS NOT NULL AND NOT (CASE WHEN regexp_full_match(trim(Amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(Amount) AS DOUBLE) END) IS NOT NULL) FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions' AS table_name, datasource, 'not_null' AS rule, 'AmountType' AS column_name, COUNT(*) FILTER (WHERE AmountType IS NULL) AS violations FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions', datasource, 'max_length', 'AmountType', COUNT(*) FILTER (WHERE length(AmountType) > 50) FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions' AS table_name, datasource, 'not_null' AS rule, 'PaidAmount' AS column_name, COUNT(*) FILTER (WHERE PaidAmount IS NULL) AS violations FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions', datasource, 'type', 'PaidAmount', COUNT(*) FILTER (WHERE PaidAmount IS NOT NULL AND NOT (CASE WHEN regexp_full_match(trim(PaidAmount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(PaidAmount) AS DOUBLE) END) IS NOT NULL) FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions' AS table_name, datasource, 'not_null' AS rule, 'ClaimID' AS column_name, COUNT(*) FILTER (WHERE ClaimID IS NULL) AS violations FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions', datasource, 'max_length', 'ClaimID', COUNT(*) FILTER (WHERE length(ClaimID) > 50) FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions' AS table_name, datasource, 'not_null' AS rule, 'PayorID' AS column_name, COUNT(*) FILTER (WHERE PayorID IS NULL) AS violations FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions', datasource, 'max_length', 'PayorID', COUNT(*) FILTER (WHERE length(PayorID) > 50) FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions' AS table_name, datasource, 'not_null' AS rule, 'ProcedureCode' AS column_name, COUNT(*) FILTER (WHERE ProcedureCode IS NULL) AS violations FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions', datasource, 'type', 'ProcedureCode', COUNT(*) FILTER (WHERE ProcedureCode IS NOT NULL AND NOT (CASE WHEN regexp_full_match(trim(ProcedureCode), '[+-]?[0-9]+') THEN TRY_CAST(trim(ProcedureCode) AS INTEGER) END) IS NOT NULL) FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions' AS table_name, datasource, 'not_null' AS rule, 'ICDCode' AS column_name, COUNT(*) FILTER (WHERE ICDCode IS NULL) AS violations FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions', datasource, 'max_length', 'ICDCode', COUNT(*) FILTER (WHERE length(ICDCode) > 50) FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions' AS table_name, datasource, 'not_null' AS rule, 'LineOfBusiness' AS column_name, COUNT(*) FILTER (WHERE LineOfBusiness IS NULL) AS violations FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions', datasource, 'max_length', 'LineOfBusiness', COUNT(*) FILTER (WHERE length(LineOfBusiness) > 50) FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions' AS table_name, datasource, 'not_null' AS rule, 'MedicaidID' AS column_name, COUNT(*) FILTER (WHERE MedicaidID IS NULL) AS violations FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions', datasource, 'max_length', 'MedicaidID', COUNT(*) FILTER (WHERE length(MedicaidID) > 50) FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions' AS table_name, datasource, 'not_null' AS rule, 'MedicareID' AS column_name, COUNT(*) FILTER (WHERE MedicareID IS NULL) AS violations FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions', datasource, 'max_length', 'MedicareID', COUNT(*) FILTER (WHERE length(MedicareID) > 50) FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions' AS table_name, datasource, 'not_null' AS rule, 'InsertDate' AS column_name, COUNT(*) FILTER (WHERE InsertDate IS NULL) AS violations FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions', datasource, 'type', 'InsertDate', COUNT(*) FILTER (WHERE InsertDate IS NOT NULL AND NOT (CASE WHEN regexp_full_match(trim(InsertDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(InsertDate) AS DATE) END) IS NOT NULL) FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions' AS table_name, datasource, 'not_null' AS rule, 'ModifiedDate' AS column_name, COUNT(*) FILTER (WHERE ModifiedDate IS NULL) AS violations FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions', datasource, 'type', 'ModifiedDate', COUNT(*) FILTER (WHERE ModifiedDate IS NOT NULL AND NOT (CASE WHEN regexp_full_match(trim(ModifiedDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(ModifiedDate) AS DATE) END) IS NOT NULL) FROM emr_transactions GROUP BY datasource
UNION ALL
SELECT 'transactions', s.datasource, 'primary_key', 'TransactionID', COALESCE(SUM(d.n), 0) FROM (SELECT DISTINCT datasource FROM emr_transactions) s
  LEFT JOIN (SELECT datasource, COUNT(*) AS n FROM emr_transactions WHERE TransactionID IS NOT NULL GROUP BY datasource, extract_date, TransactionID HAVING COUNT(*) > 1) d ON s.datasource = d.datasource GROUP BY s.datasource
UNION ALL
SELECT 'providers' AS table_name, datasource, 'not_null' AS rule, 'ProviderID' AS column_name, COUNT(*) FILTER (WHERE ProviderID IS NULL) AS violations FROM emr_providers GROUP BY datasource
UNION ALL
SELECT 'providers', datasource, 'max_length', 'ProviderID', COUNT(*) FILTER (WHERE length(ProviderID) > 50) FROM emr_providers GROUP BY datasource
UNION ALL
SELECT 'providers' AS table_name, datasource, 'not_null' AS rule, 'FirstName' AS column_name, COUNT(*) FILTER (WHERE FirstName IS NULL) AS violations FROM emr_providers GROUP BY datasource
UNION ALL
SELECT 'providers', datasource, 'max_length', 'FirstName', COUNT(*) FILTER (WHERE length(FirstName) > 50) FROM emr_providers GROUP BY datasource
UNION ALL
SELECT 'providers' AS table_name, datasource, 'not_null' AS rule, 'LastName' AS column_name, COUNT(*) FILTER (WHERE LastName IS NULL) AS violations FROM emr_providers GROUP BY datasource
UNION ALL
SELECT 'providers', datasource, 'max_length', 'LastName', COUNT(*) FILTER (WHERE length(LastName) > 50) FROM emr_providers GROUP BY datasource
UNION ALL
SELECT 'providers' AS table_name, datasource, 'not_null' AS rule, 'Specialization' AS column_name, COUNT(*) FILTER (WHERE Specialization IS NULL) AS violations FROM emr_providers GROUP BY datasource
UNION ALL
SELECT 'providers', datasource, 'max_length', 'Specialization', COUNT(*) FILTER (WHERE length(Specialization) > 50) FROM emr_providers GROUP BY datasource
UNION ALL
SELECT 'providers' AS table_name, datasource, 'not_null' AS rule, 'DeptID' AS column_name, COUNT(*) FILTER (WHERE DeptID IS NULL) AS violations FROM emr_providers GROUP BY datasource
UNION ALL
SELECT 'providers', datasource, 'max_length', 'DeptID', COUNT(*) FILTER (WHERE length(DeptID) > 50) FROM emr_providers GROUP BY datasource
UNION ALL
SELECT 'providers' AS table_name, datasource, 'not_null' AS rule, 'NPI' AS column_name, COUNT(*) FILTER (WHERE NPI IS NULL) AS violations FROM emr_providers GROUP BY datasource
UNION ALL
SELECT 'providers', datasource, 'type', 'NPI', COUNT(*) FILTER (WHERE NPI IS NOT NULL AND NOT (CASE WHEN regexp_full_match(trim(NPI), '[+-]?[0-9]+') THEN TRY_CAST(trim(NPI) AS BIGINT) END) IS NOT NULL) FROM emr_providers GROUP BY datasource
UNION ALL
SELECT 'providers', s.datasource, 'primary_key', 'ProviderID', COALESCE(SUM(d.n), 0) FROM (SELECT DISTINCT datasource FROM emr_providers) s
  LEFT JOIN (SELECT datasource, COUNT(*) AS n FROM emr_providers WHERE ProviderID IS NOT NULL GROUP BY datasource, ProviderID HAVING COUNT(*) > 1) d ON s.datasource = d.datasource GROUP BY s.datasource
UNION ALL
SELECT 'departments' AS table_name, datasource, 'not_null' AS rule, 'DeptID' AS column_name, COUNT(*) FILTER (WHERE DeptID IS NULL) AS violations FROM emr_departments GROUP BY datasource
UNION ALL
SELECT 'departments', datasource, 'max_length', 'DeptID', COUNT(*) FILTER (WHERE length(DeptID) > 50) FROM emr_departments GROUP BY datasource
UNION ALL
SELECT 'departments' AS table_name, datasource, 'not_null' AS rule, 'Name' AS column_name, COUNT(*) FILTER (WHERE Name IS NULL) AS violations FROM emr_departments GROUP BY datasource
UNION ALL
SELECT 'departments', datasource, 'max_length', 'Name', COUNT(*) FILTER (WHERE length(Name) > 50) FROM emr_departments GROUP BY datasource
UNION ALL
SELECT 'departments', s.datasource, 'primary_key', 'DeptID', COALESCE(SUM(d.n), 0) FROM (SELECT DISTINCT datasource FROM emr_departments) s
  LEFT JOIN (SELECT datasource, COUNT(*) AS n FROM emr_departments WHERE DeptID IS NOT NULL GROUP BY datasource, DeptID HAVING COUNT(*) > 1) d ON s.datasource = d.datasource GROUP BY s.datasource
