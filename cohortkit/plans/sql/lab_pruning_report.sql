-- Storage units an equality filter on test_name = 'PSA' must read, judged by each file's key range.
WITH units AS (
    SELECT _file, min(test_name) AS lo, max(test_name) AS hi, count(*) AS n
    FROM lab_results_raw WHERE _file IS NOT NULL GROUP BY _file
)
SELECT 'PSA' AS key_value,
       (SELECT count(*) FROM units) AS units,
       (SELECT count(*) FROM units WHERE lo <= 'PSA' AND 'PSA' <= hi) AS units_read,
       (SELECT coalesce(sum(n), 0) FROM units WHERE lo <= 'PSA' AND 'PSA' <= hi) AS rows_read,
       (SELECT count(*) FROM lab_results_raw WHERE test_name = 'PSA') AS matching_rows,
       (SELECT count(DISTINCT test_name) FROM lab_results_raw) AS key_cardinality
