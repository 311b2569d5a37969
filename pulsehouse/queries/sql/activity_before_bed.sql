-- uses: logs, current_samples
SELECT l.subject_id, l.record_date, start_time AS bed_time, efficiency, minutes_asleep,
    sum(value) FILTER (record_type = 'steps')::BIGINT AS evening_steps,
    avg(value) FILTER (record_type = 'heartrate') AS evening_heartrate
FROM (SELECT * FROM logs WHERE is_current AND is_main_log AND start_time IS NOT NULL) AS l
LEFT JOIN current_samples AS s
    ON s.subject_id = l.subject_id AND sample_time >= start_time - INTERVAL 3 HOUR AND sample_time < start_time
GROUP BY ALL
