-- uses: daily_activity
WITH weekly AS (
    SELECT coalesce(cohort, '(none)') AS cohort, date_trunc('week', record_date)::DATE AS week_start, subject_id,
        sum(num_steps)::BIGINT AS total_steps, count(*) AS days_with_steps
    FROM daily_activity LEFT JOIN subjects USING (subject_id)
    WHERE num_steps IS NOT NULL
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY cohort, week_start ORDER BY total_steps DESC))::INTEGER AS place
FROM weekly
QUALIFY place <= 3
