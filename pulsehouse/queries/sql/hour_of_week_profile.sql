-- uses: activity_hours
SELECT subject_id, isodow(recorded_time - INTERVAL 1 HOUR)::INTEGER AS iso_weekday,
    hour(recorded_time - INTERVAL 1 HOUR)::INTEGER AS hour_of_day, count(*) AS observed_hours,
    avg(num_steps) AS mean_steps, median(num_steps) AS median_steps
FROM activity_hours WHERE is_current AND num_steps IS NOT NULL
GROUP BY ALL
