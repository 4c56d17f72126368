-- each distinct encounter row once, with the first extract that carried it
SELECT EncounterID, PatientID, EncounterDate, EncounterType, ProviderID, DepartmentID, ProcedureCode, InsertedDate, ModifiedDate, datasource,
  MIN(extract_date) AS first_extract
FROM emr_encounters GROUP BY ALL
