-- uses: listings, boxed_responses
WITH RECURSIVE runs(run, cut) AS (
    VALUES (1, TIMESTAMPTZ '2023-02-17 00:00:00Z'), (2, TIMESTAMPTZ '2023-03-10 00:00:00Z'), (3, TIMESTAMPTZ 'infinity')
), chosen AS (
    SELECT run, subject_id, max(exported_at) FILTER (exported_at < cut) AS exported_at
    FROM runs, listings GROUP BY run, subject_id
), offered AS (
    SELECT run, subject_id, exported_at, max(submitted_at) AS last_submit
    FROM chosen LEFT JOIN boxed_responses USING (subject_id, exported_at) GROUP BY ALL
), marks AS (
    SELECT DISTINCT 1 AS run, subject_id, TIMESTAMPTZ '2023-01-01 00:00:00Z' AS mark FROM listings
    UNION ALL
    SELECT run + 1, subject_id, if(date_trunc('second', last_submit) > mark, exported_at, mark)
    FROM marks JOIN offered USING (run, subject_id)
)
SELECT subject_id, exported_at AS load_timestamp, recorded_date,
    list_extract(last_value(COLUMNS('^(.*_(?:level|yday))$') IGNORE NULLS)
        OVER (PARTITION BY run, subject_id ORDER BY response_pos), 1) AS "\1"
FROM chosen JOIN marks USING (run, subject_id) JOIN boxed_responses USING (subject_id, exported_at)
WHERE date_trunc('second', submitted_at) > mark
