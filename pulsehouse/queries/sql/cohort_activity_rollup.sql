-- uses: daily_activity
WITH labelled AS (
    SELECT subject_id, num_steps, total_minutes_asleep, coalesce(cohort, '(none)') AS cohort,
        date_trunc('week', record_date)::DATE AS week_start
    FROM daily_activity LEFT JOIN subjects USING (subject_id)
)
SELECT ['cohort_week', 'cohort', 'week', 'all'][grouping(cohort, week_start) + 1] AS grain, cohort, week_start,
    count(DISTINCT subject_id) AS subject_count, count(*) AS subject_days, sum(num_steps)::BIGINT AS total_steps,
    median(num_steps) AS median_steps, avg(total_minutes_asleep) AS mean_minutes_asleep
FROM labelled
GROUP BY CUBE (cohort, week_start)
HAVING count(*) > 0
