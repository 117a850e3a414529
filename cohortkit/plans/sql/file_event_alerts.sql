-- One alert per created object whose last path segment breaks the lab file naming rule.
SELECT event_id, k AS key,
       'Rejected file with bad name: ' || k || '. Expected lab_results_YYYYMMDD_<id>.csv' AS message
FROM (SELECT event_id, r.s3."object"."key" AS k FROM file_events, unnest(records) AS t(r))
WHERE k IS NOT NULL
  AND NOT regexp_full_match(regexp_extract(k, '[^/]*$'), 'lab_results_\p{Nd}{8}_[a-z0-9]+\.csv')
