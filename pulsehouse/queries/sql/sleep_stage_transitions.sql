-- uses: spans
WITH moves AS (
    SELECT subject_id, seconds, level AS from_level,
        lead(level) OVER (PARTITION BY payload_id ORDER BY start_time, element_pos) AS to_level
    FROM spans WHERE kind = 'stage' AND is_current AND is_main_log AND seconds > 0
)
SELECT subject_id, from_level, to_level, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY subject_id, from_level) AS probability,
    avg(seconds) AS mean_from_seconds
FROM moves WHERE to_level IS NOT NULL
GROUP BY subject_id, from_level, to_level
