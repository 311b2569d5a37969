-- uses: payloads, fact_rows
WITH reloads AS (
    SELECT subject_id, record_type, load_timestamp, payload_id, lag(payload_id) OVER by_load AS previous_id,
        lag(load_timestamp) OVER by_load AS previous_load
    FROM payloads WHERE usable AND record_type <> 'sleep'
    WINDOW by_load AS (PARTITION BY subject_id, record_type, record_date ORDER BY load_timestamp)
    QUALIFY previous_id IS NOT NULL
), earlier AS (
    SELECT r.payload_id, recorded_time, value AS old_value, true AS was_there
    FROM reloads AS r JOIN fact_rows AS f ON f.payload_id = r.previous_id
), later AS (
    SELECT payload_id, recorded_time, value AS new_value, true AS is_there FROM fact_rows
), compared AS (
    SELECT * FROM earlier FULL JOIN later USING (payload_id, recorded_time)
)
SELECT subject_id, record_type, load_timestamp, recorded_time, previous_load,
    CASE WHEN was_there IS NULL THEN 'added' WHEN is_there IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    old_value, new_value
FROM compared JOIN reloads USING (payload_id)
WHERE was_there IS NULL OR is_there IS NULL OR old_value IS DISTINCT FROM new_value
