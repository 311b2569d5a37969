-- uses: pieces
WITH touched AS (
    SELECT *, unnest(range(date_trunc('hour', start_time), end_time, INTERVAL 1 HOUR)) AS hour_start
    FROM pieces WHERE is_current AND seconds > 0
), shares AS (
    SELECT subject_id, level, hour_start + INTERVAL 1 HOUR AS recorded_time,
        date_diff('second', greatest(start_time, hour_start), least(end_time, recorded_time)) AS share
    FROM touched
)
SELECT subject_id, recorded_time,
    sum(if(level = 'light', share, 0)) / 60 AS light, sum(if(level = 'rem', share, 0)) / 60 AS rem,
    sum(if(level = 'deep', share, 0)) / 60 AS deep, sum(if(level = 'wake', share, 0)) / 60 AS wake,
    sum(if(level IN ('light', 'rem', 'deep', 'wake'), 0, share)) / 60 AS other_levels
FROM shares
GROUP BY ALL
