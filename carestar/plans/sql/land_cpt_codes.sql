-- procedure code feed with lower-case, underscored headers
SELECT CPT_Codes AS cpt_codes, Procedure_Code_Category AS procedure_code_category,
  Procedure_Code_Descriptions AS procedure_code_descriptions, Code_Status AS code_status, extract_date
FROM cpt_feed
