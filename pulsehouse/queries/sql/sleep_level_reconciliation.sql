-- uses: logs, pieces
WITH rebuilt AS (
    SELECT subject_id, record_date, level, count(*) AS piece_count, sum(seconds) AS piece_seconds
    FROM pieces WHERE is_current AND log_pos = 0 GROUP BY ALL
), reported AS (
    SELECT subject_id, record_date, unnest(json_keys(log, '$.levels.summary')) AS level,
        unnest(json_extract(log, '$.levels.summary.*')) AS entry
    FROM logs WHERE is_current AND log_pos = 0
)
SELECT subject_id, record_date, level, coalesce(piece_count, 0) AS pieces,
    coalesce(piece_seconds, 0)::BIGINT AS timeline_seconds,
    TRY_CAST(regexp_extract(entry ->> 'count', '^ *[+-]?\d+ *$') AS INTEGER) AS device_count,
    TRY_CAST(regexp_extract(entry ->> 'minutes', '^ *[+-]?\d+ *$') AS INTEGER) AS device_minutes,
    abs(timeline_seconds - 60 * device_minutes::BIGINT) < 60 AS agrees
FROM rebuilt FULL JOIN reported USING (subject_id, record_date, level)
