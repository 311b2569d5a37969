-- uses: payloads, current_samples
SELECT p.subject_id, p.record_type, p.record_date, p.load_timestamp,
    count(value) AS samples, sum(value) AS total, max(sample_time) AS last_sample_time
FROM payloads AS p LEFT JOIN current_samples USING (payload_id)
WHERE p.is_current AND p.record_type IN ('steps', 'calories', 'distance', 'sedentary')
GROUP BY ALL
