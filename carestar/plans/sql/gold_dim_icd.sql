-- distinct current diagnosis codes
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
)
SELECT * FROM dim_icd
