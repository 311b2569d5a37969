-- uses: payloads, activity_measures, sleep_summaries
SELECT p.subject_id, p.record_date, max(num_steps) AS num_steps, max(minutes_sedentary) AS minutes_sedentary,
    max(total_calories) AS total_calories, max(distance_in_meters) AS distance_in_meters,
    max(avg_heartrate) AS avg_heartrate, max(total_minutes_asleep) FILTER (has_log) AS total_minutes_asleep
FROM payloads AS p
LEFT JOIN (SELECT * FROM activity_measures WHERE recorded_time IS NULL) USING (payload_id)
LEFT JOIN sleep_summaries USING (payload_id)
WHERE p.is_current
GROUP BY p.subject_id, p.record_date
