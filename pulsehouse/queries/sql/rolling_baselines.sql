-- uses: daily_activity
WITH measured AS (
    SELECT subject_id, record_date, unnest(['num_steps', 'avg_heartrate', 'total_minutes_asleep']) AS measure,
        unnest([num_steps::DOUBLE, avg_heartrate::DOUBLE, total_minutes_asleep::DOUBLE]) AS value
    FROM daily_activity
), paired AS (
    SELECT d.*, d.record_date - past.record_date AS age, past.value AS past_value
    FROM measured AS d JOIN measured AS past USING (subject_id, measure)
    WHERE d.value IS NOT NULL AND age BETWEEN 0 AND 28
)
SELECT subject_id, record_date, measure, value, avg(past_value) FILTER (age < 7) AS mean_7d,
    count(past_value) FILTER (age > 0) AS baseline_days, avg(past_value) FILTER (age > 0) AS baseline_mean,
    stddev_samp(past_value) FILTER (age > 0) AS baseline_sd
FROM paired
GROUP BY ALL
