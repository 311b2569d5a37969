-- uses: listings, boxed_responses
WITH RECURSIVE offered AS (
    SELECT subject_id, exported_at, max(submitted_at) AS last_submit,
        row_number() OVER (PARTITION BY subject_id ORDER BY exported_at) AS run
    FROM boxed_responses GROUP BY subject_id, exported_at
), marks AS (
    SELECT DISTINCT 1 AS run, subject_id, TIMESTAMPTZ '2023-01-01 00:00:00Z' AS mark FROM listings
    UNION ALL
    SELECT run + 1, subject_id, if(date_trunc('second', last_submit) > mark, exported_at, mark)
    FROM marks JOIN offered USING (run, subject_id)
)
SELECT subject_id, exported_at AS load_timestamp, response_pos, recorded_date,
    list_extract(last_value(COLUMNS('^(.*_(?:level|yday))$') IGNORE NULLS)
        OVER (PARTITION BY run, subject_id ORDER BY response_pos), 1) AS "\1"
FROM offered JOIN marks USING (run, subject_id) JOIN boxed_responses USING (subject_id, exported_at)
WHERE date_trunc('second', submitted_at) > mark
