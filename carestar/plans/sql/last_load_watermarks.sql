-- last successful load per source and table
SELECT data_source, tablename, MAX(loaddate) AS last_loaddate, COUNT(loaddate) AS loads FROM load_logs GROUP BY ALL
