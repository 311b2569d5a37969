-- uses: daily_responses, logs, daily_activity
SELECT r.* EXCLUDE (response_pos, response_id, submitted_at),
    CASE WHEN happiness_level >= 4 THEN 'happy' WHEN happiness_level <= 2 THEN 'sad'
        WHEN happiness_level = 3 THEN 'neutral' END AS mood,
    minutes_asleep, efficiency, (epoch(start_time) - epoch(r.recorded_date)) / 60 AS bedtime_minutes,
    num_steps AS steps_yday, minutes_sedentary AS sedentary_yday, avg_heartrate AS heartrate_yday
FROM daily_responses AS r
LEFT JOIN (SELECT * FROM logs WHERE is_current AND is_main_log) AS l
    ON l.subject_id = r.subject_id AND l.record_date = r.recorded_date
LEFT JOIN daily_activity AS d ON d.subject_id = r.subject_id AND d.record_date = r.recorded_date - 1
