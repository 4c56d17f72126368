-- current clean procedure codes
WITH src AS (
  SELECT CPT_Codes AS cpt_codes, Procedure_Code_Category AS procedure_code_category,
    Procedure_Code_Descriptions AS procedure_code_descriptions, Code_Status AS code_status,
    (CPT_Codes IS NULL OR Procedure_Code_Descriptions IS NULL) AS is_quarantined, extract_date
  FROM cpt_feed
),
winners AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY extract_date, cpt_codes ORDER BY CAST(cpt_codes AS VARCHAR) DESC NULLS LAST, CAST(procedure_code_category AS VARCHAR) DESC NULLS LAST, CAST(procedure_code_descriptions AS VARCHAR) DESC NULLS LAST, CAST(code_status AS VARCHAR) DESC NULLS LAST, CAST(is_quarantined AS VARCHAR) DESC NULLS LAST) AS rn
    FROM src WHERE cpt_codes IS NOT NULL
  ) WHERE rn = 1
),
flagged AS (
  SELECT *, (ROW_NUMBER() OVER w = 1 OR (LAG(procedure_code_category) OVER w IS DISTINCT FROM procedure_code_category) OR (LAG(procedure_code_descriptions) OVER w IS DISTINCT FROM procedure_code_descriptions) OR (LAG(code_status) OVER w IS DISTINCT FROM code_status) OR (LAG(is_quarantined) OVER w IS DISTINCT FROM is_quarantined)) AS changed
  FROM winners
  WINDOW w AS (PARTITION BY cpt_codes ORDER BY extract_date)
),
versions AS (
  SELECT *, LEAD(extract_date) OVER (PARTITION BY cpt_codes ORDER BY extract_date) AS next_change
  FROM flagged WHERE changed
),
null_keys AS (
  SELECT cpt_codes, procedure_code_category, procedure_code_descriptions, code_status, is_quarantined, MIN(extract_date) AS extract_date
  FROM src WHERE cpt_codes IS NULL
  GROUP BY ALL
),
history AS (
  SELECT cpt_codes, procedure_code_category, procedure_code_descriptions, code_status, is_quarantined,
    CAST(extract_date AS TIMESTAMP) AS audit_insertdate,
    CASE WHEN next_change IS NULL THEN CAST(extract_date AS TIMESTAMP) ELSE CAST(next_change AS TIMESTAMP) END AS audit_modifieddate,
    next_change IS NULL AS is_current
  FROM versions
  UNION ALL
  SELECT cpt_codes, procedure_code_category, procedure_code_descriptions, code_status, is_quarantined, CAST(extract_date AS TIMESTAMP) AS audit_insertdate, CAST(extract_date AS TIMESTAMP) AS audit_modifieddate, TRUE AS is_current
  FROM null_keys
),
dim_cpt_code AS (
  SELECT cpt_codes, procedure_code_category, procedure_code_descriptions, code_status,
    (SELECT CAST(MAX(extract_date) AS TIMESTAMP) FROM cpt_feed) AS refreshed_at
  FROM history WHERE is_current AND NOT is_quarantined
)
SELECT * FROM dim_cpt_code
