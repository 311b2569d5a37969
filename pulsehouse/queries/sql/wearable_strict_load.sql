-- uses: payloads, fact_rows
WITH built AS (
    SELECT * FROM fact_rows WHERE record_date < '2023-03-12'
), appended AS (
    SELECT * FROM fact_rows AS offered
    WHERE record_date = '2023-03-12' AND recorded_time > (
        SELECT coalesce(max(recorded_time), '2023-02-21') FROM built AS kept
        WHERE kept.fact = offered.fact AND kept.subject_id = offered.subject_id)
), invalid AS (
    SELECT record_type IN ('sleep', 'steps', 'calories', 'distance', 'sedentary', 'heartrate') AS known_type
    FROM payloads WHERE record_date = '2023-03-12' AND NOT valid
), attempts(attempt, refused) AS (
    SELECT 1, count(*) FROM invalid
    UNION ALL SELECT 2, count(*) FROM invalid WHERE NOT known_type
    UNION ALL SELECT 3, 0
)
SELECT attempt, if(refused > 0, 'failed', 'loaded') AS status, refused, fact, subject_id, count(*) AS row_count,
    max(recorded_time) AS last_time, sum(value) AS value_sum
FROM attempts JOIN (FROM built UNION ALL FROM appended) ON refused = 0 OR record_date < '2023-03-12'
GROUP BY ALL
