-- The rows that each valid payload offers to the seven facts.
-- uses: activity_hours, sleep_hours, sleep_summaries
SELECT record_type AS fact, payload_id, subject_id, record_type, record_date, load_timestamp, is_current, recorded_time,
    coalesce(num_steps::DOUBLE, total_calories::DOUBLE, distance_in_meters::DOUBLE, minutes_sedentary::DOUBLE,
        avg_heartrate::DOUBLE) AS value
FROM activity_hours
UNION ALL
SELECT 'sleep', payload_id, subject_id, 'sleep', record_date, load_timestamp, is_current, recorded_time,
    light + rem + deep
FROM sleep_hours
UNION ALL
SELECT 'sleep_daily_summary', payload_id, subject_id, 'sleep', record_date, load_timestamp, is_current,
    recorded_date::TIMESTAMP, minutes_asleep
FROM sleep_summaries
