-- uses: fact_rows, sleep_timeline
WITH view_rows AS (
    SELECT if(fact = 'sleep', 'int_sleep', 'stg_' || fact) AS view_name, subject_id, load_timestamp, recorded_time, value
    FROM fact_rows
    UNION ALL
    SELECT 'stg_sleep', subject_id, load_timestamp, start_time, epoch(end_time) - epoch(start_time) FROM sleep_timeline
), warehouses(warehouse, cut) AS (
    VALUES ('live', TIMESTAMPTZ 'infinity'), ('trial', TIMESTAMPTZ '2023-02-21 00:00:00Z')
)
SELECT warehouse, view_name, subject_id, count(DISTINCT load_timestamp) AS loads, count(*) AS row_count,
    min(recorded_time) AS first_time, max(recorded_time) AS last_time, sum(value) AS value_sum
FROM warehouses JOIN view_rows ON load_timestamp < cut
GROUP BY ALL
