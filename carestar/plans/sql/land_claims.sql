-- claim rows tagged by the hospital named in the file path
SELECT *, CASE WHEN contains(source_file, 'hospital1') THEN 'hosa' WHEN contains(source_file, 'hospital2') THEN 'hosb' END AS datasource
FROM claim_files
