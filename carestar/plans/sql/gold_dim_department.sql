-- distinct clean departments
WITH departments AS (
  SELECT DeptID || '-' || datasource AS Dept_Id, DeptID AS SRC_Dept_Id, Name, datasource,
    (DeptID IS NULL OR Name IS NULL) AS is_quarantined
  FROM emr_departments
),
dim_department AS (
  SELECT DISTINCT Dept_Id, SRC_Dept_Id, Name, datasource FROM departments WHERE NOT is_quarantined
)
SELECT * FROM dim_department
