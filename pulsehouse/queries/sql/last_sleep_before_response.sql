-- uses: home_zones, questionnaire_responses_wide, sleep_logs_all
WITH localised AS (
    SELECT subject_id, response_pos, tiredness_level,
        timezone(coalesce(home_zone, 'America/Los_Angeles'), submitted_at) AS local_time
    FROM questionnaire_responses_wide LEFT JOIN home_zones USING (subject_id)
)
SELECT r.*, log_id, end_time AS sleep_end, minutes_asleep,
    (epoch_us(local_time) - epoch_us(end_time)) / 60000000 AS minutes_since_waking
FROM localised AS r
LEFT JOIN sleep_logs_all AS l
    ON l.subject_id = r.subject_id AND end_time BETWEEN local_time - INTERVAL 24 HOUR AND local_time
QUALIFY row_number()
    OVER (PARTITION BY r.subject_id, response_pos ORDER BY end_time DESC, record_date DESC, log_pos DESC) = 1
