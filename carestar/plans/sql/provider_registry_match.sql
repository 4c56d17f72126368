-- each provider's registry number against its latest detail response
WITH providers AS (
  SELECT DISTINCT ProviderID, FirstName, LastName, Specialization, DeptID, CASE WHEN regexp_full_match(NPI, '[+-]?[0-9]+') THEN TRY_CAST(NPI AS BIGINT) END AS NPI, datasource,
    (ProviderID IS NULL OR DeptID IS NULL OR (NPI IS NOT NULL AND (CASE WHEN regexp_full_match(NPI, '[+-]?[0-9]+') THEN TRY_CAST(NPI AS BIGINT) END) IS NULL)) AS is_quarantined
  FROM emr_providers
),
dim_provider AS (
  SELECT ProviderID, FirstName, LastName, DeptID || '-' || datasource AS DeptID, NPI, datasource
  FROM providers WHERE NOT is_quarantined
),
latest AS (
  SELECT * FROM npi_details QUALIFY ROW_NUMBER() OVER (PARTITION BY number ORDER BY extract_date DESC, status_code DESC NULLS LAST, results DESC NULLS LAST) = 1
)
SELECT p.ProviderID, p.datasource, p.NPI,
  CASE WHEN p.NPI IS NULL THEN 'no_number' WHEN l.number IS NULL THEN 'not_requested' WHEN l.status_code <> 200 THEN 'failed'
       WHEN COALESCE(len(l.results), 0) = 0 THEN 'not_found' ELSE 'found' END AS match,
  CASE WHEN p.NPI IS NOT NULL AND l.number IS NOT NULL AND l.status_code = 200 AND COALESCE(len(l.results), 0) > 0 THEN l.results[1].enumeration_type END AS registry_type
FROM providers p LEFT JOIN latest l ON p.NPI = l.number WHERE p.ProviderID IS NOT NULL
