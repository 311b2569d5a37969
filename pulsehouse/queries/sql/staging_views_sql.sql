-- uses: fact_rows, sleep_timeline
WITH view_rows AS (
    SELECT if(fact = 'sleep', 'int_sleep', 'stg_' || fact) AS view_name, subject_id, load_timestamp, recorded_time
    FROM fact_rows
    UNION ALL
    SELECT 'stg_sleep', subject_id, load_timestamp, start_time FROM sleep_timeline
)
SELECT view_name, subject_id, load_timestamp, count(*) AS row_count,
    min(recorded_time) AS first_time, max(recorded_time) AS last_time
FROM view_rows
GROUP BY ALL
