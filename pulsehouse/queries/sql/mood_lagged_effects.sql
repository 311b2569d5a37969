-- uses: daily_responses, daily_activity
WITH grid AS (
    SELECT unnest(['total_minutes_asleep', 'num_steps']) AS factor, range::INTEGER AS lag_days FROM range(8)
), paired AS (
    SELECT subject_id, (recorded_date - record_date)::INTEGER AS lag_days, happiness_level,
        unnest(['total_minutes_asleep', 'num_steps']) AS factor, unnest([total_minutes_asleep, num_steps]) AS value
    FROM daily_responses JOIN daily_activity USING (subject_id)
    WHERE recorded_date - record_date BETWEEN 0 AND 7
), centred AS (
    SELECT factor, lag_days, subject_id, happiness_level - avg(happiness_level) OVER own AS x,
        value - avg(value) OVER own AS y
    FROM paired WHERE happiness_level IS NOT NULL AND value IS NOT NULL
    WINDOW own AS (PARTITION BY factor, lag_days, subject_id)
)
SELECT factor, lag_days, count(subject_id) AS pairs, count(DISTINCT subject_id) AS subject_count,
    sum(x * y) / nullif(sqrt(sum(x * x) * sum(y * y)), 0) AS correlation
FROM grid LEFT JOIN centred USING (factor, lag_days)
GROUP BY ALL
