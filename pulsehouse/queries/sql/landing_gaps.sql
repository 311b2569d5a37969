-- uses: payloads
WITH calendar AS (
    SELECT subject_id, unnest(generate_series(min(record_date), max(record_date), INTERVAL 1 DAY))::DATE AS record_date
    FROM payloads GROUP BY subject_id
), expected AS (
    SELECT *, unnest(['sleep', 'steps', 'calories', 'distance', 'sedentary', 'heartrate']) AS record_type FROM calendar
), missing AS (
    SELECT subject_id, record_type, record_date, count(payload_id) AS loads,
        record_date - (row_number() OVER (PARTITION BY subject_id, record_type ORDER BY record_date))::INTEGER AS gap
    FROM expected LEFT JOIN payloads USING (subject_id, record_type, record_date)
    GROUP BY subject_id, record_type, record_date
    HAVING count(*) FILTER (usable) = 0
)
SELECT subject_id, record_type, min(record_date) AS gap_start, max(record_date) AS gap_end,
    count(*)::INTEGER AS missing_days, sum(loads)::BIGINT AS failed_loads
FROM missing
GROUP BY subject_id, record_type, gap
