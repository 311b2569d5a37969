-- uses: pieces, current_samples
WITH kept AS (
    SELECT * FROM pieces WHERE is_current AND is_main_log AND seconds > 0
), lengths AS (
    SELECT subject_id, record_date, level, sum(seconds)::BIGINT AS level_seconds FROM kept GROUP BY ALL
), matches AS (
    SELECT k.subject_id, k.record_date, level, value::DOUBLE AS pulse
    FROM kept AS k JOIN current_samples AS s
        ON s.subject_id = k.subject_id AND sample_time >= start_time AND sample_time < end_time
    WHERE record_type = 'heartrate'
)
SELECT subject_id, record_date, level, level_seconds, count(pulse) AS samples, avg(pulse) AS avg_heartrate,
    min(pulse) AS min_heartrate, max(pulse) AS max_heartrate
FROM lengths LEFT JOIN matches USING (subject_id, record_date, level)
GROUP BY ALL
