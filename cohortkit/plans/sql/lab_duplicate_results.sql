-- Result ids delivered more than once.
SELECT result_id, count(*) AS rows, count(DISTINCT _loaded_at) AS deliveries, count(DISTINCT test_value) AS distinct_values,
       min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at
FROM lab_results_raw
WHERE result_id IS NOT NULL
GROUP BY result_id
HAVING count(*) >= 2
