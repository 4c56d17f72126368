-- current registry records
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
SELECT npi_id, first_name, last_name, position, organisation_name, last_updated, (SELECT CAST(MAX(extract_date) AS TIMESTAMP) FROM npi_search) AS refreshed_at FROM npi_history WHERE is_current_flag
