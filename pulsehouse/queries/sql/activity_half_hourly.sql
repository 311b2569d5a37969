-- uses: current_samples
SELECT subject_id, record_type, time_bucket(INTERVAL 30 MINUTE, sample_time) + INTERVAL 30 MINUTE AS recorded_time,
    count(*) AS samples, sum(value) AS total, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM current_samples
GROUP BY ALL
