-- The hourly minutes of the first log of each valid sleep payload.
-- uses: pieces
WITH labelled AS (
    SELECT *, date_trunc('hour', start_time) + INTERVAL 1 HOUR AS first_label,
        date_trunc('hour', end_time) + INTERVAL 1 HOUR AS last_label
    FROM pieces WHERE log_pos = 0
), shares AS (
    SELECT *, unnest([first_label, last_label]) AS recorded_time,
        unnest([date_diff('second', start_time, first_label), date_diff('second', first_label, end_time)]) AS share
    FROM labelled
)
SELECT payload_id, subject_id, record_date, load_timestamp, is_current, recorded_time,
    sum(if(level = 'light', share, 0)) / 60 AS light, sum(if(level = 'rem', share, 0)) / 60 AS rem,
    sum(if(level = 'deep', share, 0)) / 60 AS deep, sum(if(level = 'wake', share, 0)) / 60 AS wake
FROM shares
GROUP BY ALL
