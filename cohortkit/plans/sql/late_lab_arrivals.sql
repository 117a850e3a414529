-- Per landed lab file: rows, rows collected more than 30 days before the file landed, longest delay in calendar days.
SELECT _file, count(*) AS rows,
       count(*) FILTER (WHERE _loaded_at - collected_at > INTERVAL 30 DAY) AS late_rows,
       max(date_diff('day', CAST(collected_at AS DATE), CAST(_loaded_at AS DATE))) AS max_delay_days
FROM lab_results_raw
WHERE _file IS NOT NULL
GROUP BY _file
