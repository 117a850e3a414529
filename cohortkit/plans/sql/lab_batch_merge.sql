-- Rows an insert-only merge of the rows loaded from 2025 on inserts into a table curated from the earlier rows.
SELECT s.result_id, s.patient_id, s.test_name,
       CASE WHEN regexp_full_match(trim(s.test_value, ' ' || chr(9) || chr(13) || chr(10)),
                                   '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(s.test_value, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) END AS test_value_num,
       s.collected_at, TIMESTAMP '2027-01-01 00:00:00' AS merged_at
FROM lab_results_raw s
WHERE s._loaded_at >= TIMESTAMP '2025-01-01 00:00:00'
  AND (s.result_id IS NULL OR s.result_id NOT IN (
        SELECT result_id FROM lab_results_raw
        WHERE _loaded_at < TIMESTAMP '2025-01-01 00:00:00' AND result_id IS NOT NULL))
