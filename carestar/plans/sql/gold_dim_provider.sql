-- clean providers with hospital-scoped department keys
WITH providers AS (
  SELECT DISTINCT ProviderID, FirstName, LastName, Specialization, DeptID, CASE WHEN regexp_full_match(NPI, '[+-]?[0-9]+') THEN TRY_CAST(NPI AS BIGINT) END AS NPI, datasource,
    (ProviderID IS NULL OR DeptID IS NULL OR (NPI IS NOT NULL AND (CASE WHEN regexp_full_match(NPI, '[+-]?[0-9]+') THEN TRY_CAST(NPI AS BIGINT) END) IS NULL)) AS is_quarantined
  FROM emr_providers
),
dim_provider AS (
  SELECT ProviderID, FirstName, LastName, DeptID || '-' || datasource AS DeptID, NPI, datasource
  FROM providers WHERE NOT is_quarantined
)
SELECT * FROM dim_provider
