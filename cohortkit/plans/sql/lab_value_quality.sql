-- Per test name: rows, values that type as plain numbers, non-null values that do not, null values.
WITH typed AS (
    SELECT test_name, test_value,
           regexp_full_match(trim(test_value, ' ' || chr(9) || chr(13) || chr(10)),
                             '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_number
    FROM lab_results_raw
)
SELECT test_name, count(*) AS rows,
       count(*) FILTER (WHERE is_number) AS numeric,
       count(*) FILTER (WHERE test_value IS NOT NULL AND NOT is_number) AS non_numeric,
       count(*) FILTER (WHERE test_value IS NULL) AS null_values,
       (count(*) FILTER (WHERE is_number))::DOUBLE / count(*) AS numeric_share
FROM typed
GROUP BY test_name
