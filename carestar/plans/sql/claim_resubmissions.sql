-- claims submitted more than once
WITH claims AS (
  SELECT *, CASE WHEN contains(source_file, 'hospital1') THEN 'hosa' WHEN contains(source_file, 'hospital2') THEN 'hosb' END AS datasource
  FROM claim_files
)
SELECT datasource, ClaimID, COUNT(*) AS submissions, COUNT(DISTINCT source_file) AS files,
  COALESCE(list_sort(list_distinct(list(ClaimStatus) FILTER (WHERE ClaimStatus IS NOT NULL))), CAST([] AS VARCHAR[])) AS statuses,
  COUNT(DISTINCT ClaimStatus) > 1 AS status_changed
FROM claims WHERE ClaimID IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1
