-- Every raw lab row with test_value typed to a double when it is a plain decimal number after trimming ASCII white space.
SELECT result_id, patient_id, test_name,
       CASE WHEN regexp_full_match(trim(test_value, ' ' || chr(9) || chr(13) || chr(10)),
                                   '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(test_value, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) END AS test_value_num,
       collected_at
FROM lab_results_raw
