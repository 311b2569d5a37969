-- uses: payloads, activity_hours
WITH packed AS (
    SELECT *, (recorded_time, num_steps, avg_mets, total_calories, distance_in_meters, minutes_sedentary, avg_heartrate,
        max_heartrate, min_heartrate)::VARCHAR AS fact_row
    FROM activity_hours
), kept AS (
    SELECT record_type, subject_id, (recorded_time - INTERVAL 1 HOUR)::DATE AS record_date, list(fact_row) AS kept_rows
    FROM packed WHERE load_timestamp < TIMESTAMPTZ '2023-03-10 00:00:00Z' GROUP BY ALL
), offered AS (
    SELECT payload_id, list(fact_row) AS offered_rows FROM packed GROUP BY ALL
), compared AS (
    SELECT record_type AS fact, subject_id, record_date,
        list_sort(coalesce(kept_rows, [])) AS have, list_sort(coalesce(offered_rows, [])) AS want
    FROM payloads LEFT JOIN offered USING (payload_id) LEFT JOIN kept USING (record_type, subject_id, record_date)
    WHERE is_current AND record_type <> 'sleep'
)
SELECT fact, subject_id, record_date, len(have) AS stored_rows, len(want) AS current_rows,
    CASE WHEN have = [] THEN 'missing' WHEN list_sort(list_distinct(have)) = want THEN 'repeated' ELSE 'outdated' END
        AS problem
FROM compared WHERE have <> want
