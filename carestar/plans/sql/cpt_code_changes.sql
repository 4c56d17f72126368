-- procedure codes added, removed or revised between consecutive extracts
WITH per AS (
  SELECT extract_date, trim(CPT_Codes) AS cpt_code, MAX(Procedure_Code_Descriptions) AS description
  FROM cpt_feed WHERE CPT_Codes IS NOT NULL GROUP BY ALL
),
rel AS (SELECT extract_date, LAG(extract_date) OVER (ORDER BY extract_date) AS prev FROM (SELECT DISTINCT extract_date FROM cpt_feed)),
cur AS (SELECT r.extract_date, p.cpt_code, p.description FROM rel r JOIN per p ON p.extract_date = r.extract_date WHERE r.prev IS NOT NULL),
old AS (SELECT r.extract_date, p.cpt_code, p.description FROM rel r JOIN per p ON p.extract_date = r.prev)
SELECT COALESCE(c.extract_date, o.extract_date) AS extract_date, COALESCE(c.cpt_code, o.cpt_code) AS cpt_code,
  CASE WHEN o.cpt_code IS NULL THEN 'added' WHEN c.cpt_code IS NULL THEN 'removed' ELSE 'revised' END AS change,
  o.description AS old_description, c.description AS new_description
FROM cur c FULL OUTER JOIN old o ON c.extract_date = o.extract_date AND c.cpt_code = o.cpt_code
WHERE o.cpt_code IS NULL OR c.cpt_code IS NULL OR c.description IS DISTINCT FROM o.description
