-- uses: payloads, dataset_elements
WITH faults AS (
    SELECT payload_id, count(*) - count(sample_time) AS bad_times,
        count(sample_time) FILTER (value IS NULL) AS null_values,
        count(sample_time) - count(DISTINCT sample_time) AS repeated_times
    FROM dataset_elements WHERE usable GROUP BY ALL
)
SELECT subject_id, record_type, count(*) AS payloads, sum(copies - 1)::BIGINT AS extra_copies,
    count(*) FILTER (NOT valid) AS invalid, count(*) FILTER (valid AND NOT usable) AS unusable,
    coalesce(sum(bad_times), 0)::BIGINT AS bad_times, coalesce(sum(null_values), 0)::BIGINT AS null_values,
    coalesce(sum(repeated_times), 0)::BIGINT AS repeated_times
FROM payloads LEFT JOIN faults USING (payload_id)
GROUP BY subject_id, record_type
