-- denial rate per payer and hospital over the latest row of each claim
WITH claims AS (
  SELECT *, CASE WHEN contains(source_file, 'hospital1') THEN 'hosa' WHEN contains(source_file, 'hospital2') THEN 'hosb' END AS datasource
  FROM claim_files
),
latest AS (
  SELECT * FROM claims WHERE ClaimID IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY datasource, ClaimID ORDER BY CASE WHEN regexp_full_match(ModifiedDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ModifiedDate AS DATE) END DESC NULLS LAST, source_file DESC NULLS LAST, ClaimID DESC NULLS LAST, PatientID DESC NULLS LAST, EncounterID DESC NULLS LAST, ProviderID DESC NULLS LAST, DeptID DESC NULLS LAST, ServiceDate DESC NULLS LAST, ClaimDate DESC NULLS LAST, PayorID DESC NULLS LAST, PayorType DESC NULLS LAST, ClaimAmount DESC NULLS LAST, PaidAmount DESC NULLS LAST, Deductible DESC NULLS LAST, Copay DESC NULLS LAST, ClaimStatus DESC NULLS LAST, InsertDate DESC NULLS LAST, ModifiedDate DESC NULLS LAST) = 1
)
SELECT datasource, PayorID, COUNT(*) AS claims, COUNT(*) FILTER (WHERE ClaimStatus = 'Denied') AS denied,
  COUNT(*) FILTER (WHERE ClaimStatus = 'Denied') / COUNT(*) AS denial_rate
FROM latest GROUP BY ALL
