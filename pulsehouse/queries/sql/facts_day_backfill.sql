-- uses: payloads, fact_rows
WITH replacing AS (
    SELECT payload_id, subject_id, record_type, record_date FROM payloads
    WHERE is_current AND record_type <> 'sleep' AND record_date BETWEEN '2023-03-01' AND '2023-03-08'
)
SELECT fact, subject_id, recorded_time, value, true AS backfilled FROM fact_rows SEMI JOIN replacing USING (payload_id)
UNION ALL
SELECT fact, subject_id, recorded_time, value, false
FROM fact_rows AS f
ANTI JOIN replacing AS r
    ON r.subject_id = f.subject_id AND r.record_type = f.fact
    AND r.record_date = (f.recorded_time - INTERVAL 1 HOUR)::DATE
WHERE record_type <> 'sleep' AND load_timestamp < TIMESTAMPTZ '2023-03-10 00:00:00Z'
