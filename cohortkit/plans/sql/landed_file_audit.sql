-- Per landed lab file: naming rule, deliveries, rows, distinct results, first and last load.
SELECT _file,
       regexp_full_match(regexp_extract(_file, '[^/]*$'), 'lab_results_\p{Nd}{8}_[a-z0-9]+\.csv') AS name_ok,
       count(DISTINCT _loaded_at) AS deliveries, count(*) AS rows, count(DISTINCT result_id) AS distinct_results,
       min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at
FROM lab_results_raw
WHERE _file IS NOT NULL
GROUP BY _file
