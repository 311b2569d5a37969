-- uses: daily_activity
WITH met AS (
    SELECT *, record_date - (row_number() OVER (PARTITION BY subject_id ORDER BY record_date))::INTEGER AS streak
    FROM daily_activity WHERE num_steps >= 10000
)
SELECT subject_id, min(record_date) AS streak_start, max(record_date) AS streak_end, count(*)::INTEGER AS streak_days,
    sum(num_steps)::BIGINT AS total_steps,
    row_number() OVER (PARTITION BY subject_id ORDER BY count(*) DESC, min(record_date)) = 1 AS is_longest
FROM met
GROUP BY subject_id, streak
