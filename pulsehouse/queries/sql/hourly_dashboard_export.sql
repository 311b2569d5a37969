-- uses: activity_hours
SELECT subject_id, recorded_time, record_date, max(num_steps) AS num_steps, max(avg_mets) AS avg_mets,
    max(total_calories) AS total_calories, max(distance_in_meters) AS distance_in_meters,
    max(minutes_sedentary) AS minutes_sedentary, max(avg_heartrate) AS avg_heartrate,
    max(max_heartrate) AS max_heartrate, max(min_heartrate) AS min_heartrate
FROM activity_hours WHERE is_current
GROUP BY subject_id, recorded_time, record_date
