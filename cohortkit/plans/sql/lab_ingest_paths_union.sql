-- Raw lab rows tagged with the path that landed them.
SELECT *, CASE WHEN starts_with(_file, 'lab_results/') THEN 'stream'
               WHEN starts_with(_file, 'exports/') THEN 'batch'
               ELSE 'unknown' END AS ingest_path
FROM lab_results_raw
