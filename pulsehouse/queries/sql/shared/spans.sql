-- The stages and short wakes of every log.
-- uses: logs
WITH arrays AS (
    SELECT *, 'stage' AS kind, json_extract(log, '$.levels.data[*]') AS elements FROM logs
    UNION ALL
    SELECT *, 'short_wake', json_extract(log, '$.levels.shortData[*]') FROM logs
), numbered AS (
    SELECT payload_id, subject_id, record_date, load_timestamp, is_current, log_pos, is_main_log, log_id, kind,
        unnest(elements) AS element, (generate_subscripts(elements, 1) - 1)::INTEGER AS element_pos
    FROM arrays
), typed AS (
    SELECT * EXCLUDE (element), element ->> 'level' AS level,
        TRY_CAST(regexp_extract(element ->> 'dateTime', '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.000$')
            AS TIMESTAMP) AS start_time,
        TRY_CAST(regexp_extract(element ->> 'seconds', '^ *[+-]?\d+ *$') AS INTEGER) AS seconds
    FROM numbered
)
SELECT *, start_time + to_seconds(seconds) AS end_time
FROM typed
WHERE level IS NOT NULL AND start_time IS NOT NULL AND seconds >= 0
