-- Notes files loaded more than once, with the rows the extra loads added.
WITH f AS (
    SELECT _file, min(_loaded_at) AS first_at, max(_loaded_at) AS last_at,
           count(DISTINCT _loaded_at) AS loads, count(*) AS rows
    FROM clinical_notes GROUP BY _file
)
SELECT f._file, f.loads, f.rows,
       (SELECT count(*) FROM clinical_notes c WHERE c._file = f._file AND c._loaded_at <> f.first_at) AS extra_rows,
       f.first_at AS first_loaded_at, f.last_at AS last_loaded_at
FROM f
WHERE f.loads >= 2
