-- Two uninterrupted runs.
-- uses: payloads, fact_rows
WITH after_first AS (
    SELECT * FROM fact_rows WHERE load_timestamp < TIMESTAMPTZ '2023-03-10 00:00:00Z'
), after_second AS (
    SELECT * FROM after_first
    UNION ALL
    SELECT * FROM fact_rows AS offered
    WHERE recorded_time > (
        SELECT coalesce(max(recorded_time), '2023-02-21') FROM after_first AS kept
        WHERE kept.fact = offered.fact AND kept.subject_id = offered.subject_id)
), landed AS (
    SELECT subject_id, record_type, count(*) AS landed_payloads FROM payloads WHERE valid GROUP BY ALL
)
SELECT fact, subject_id, landed_payloads, count(*) AS row_count, max(recorded_time) AS last_time,
    sum(value) AS value_sum
FROM after_second JOIN landed USING (subject_id, record_type)
GROUP BY ALL
