-- Last file ingested, last load time, number of files and rows.
SELECT (SELECT _file FROM lab_results_raw WHERE _file IS NOT NULL ORDER BY _loaded_at DESC, _file DESC LIMIT 1) AS last_file,
       max(_loaded_at) AS last_loaded_at, count(DISTINCT _file) AS files, count(*) AS rows
FROM lab_results_raw
