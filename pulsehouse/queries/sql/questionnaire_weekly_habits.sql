-- uses: daily_responses
SELECT subject_id, date_trunc('week', recorded_date - 1)::DATE AS week_start, count(*) AS reported_days,
    count(*) FILTER (breakfast_yday) AS breakfast_days, count(*) FILTER (lunch_yday) AS lunch_days,
    avg(snack_amount_yday) AS mean_snacks,
    sum(minutes_assignments_yday) FILTER (minutes_assignments_yday BETWEEN 0 AND 1440)::BIGINT AS minutes_assignments,
    sum(minutes_self_study_yday) FILTER (minutes_self_study_yday BETWEEN 0 AND 1440)::BIGINT AS minutes_self_study,
    sum(minutes_job_hunting_yday) FILTER (minutes_job_hunting_yday BETWEEN 0 AND 1440)::BIGINT AS minutes_job_hunting,
    sum(minutes_exercises_yday) FILTER (minutes_exercises_yday BETWEEN 0 AND 1440)::BIGINT AS minutes_exercises
FROM daily_responses
GROUP BY ALL
