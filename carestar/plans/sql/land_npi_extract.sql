-- registry rows of the newest extract for NV / Eldale
WITH npi_hits AS (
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
)
SELECT npi_id, first_name, last_name, position, organisation_name, last_updated, extract_date AS refreshed_at
FROM npi_rows WHERE extract_date = (SELECT MAX(extract_date) FROM npi_search)
