-- uses: daily_activity, questionnaire_responses_wide
WITH intake AS (
    SELECT subject_id, enrolled_on, date_trunc('week', enrolled_on)::DATE AS enrol_week,
        count(*) OVER (PARTITION BY date_trunc('week', enrolled_on)) AS enrolled
    FROM subjects WHERE enrolled_on IS NOT NULL
), active AS (
    SELECT *
    FROM (SELECT subject_id, record_date AS active_on, true AS wears
        FROM daily_activity WHERE avg_heartrate IS NOT NULL)
    FULL JOIN (SELECT subject_id, recorded_date AS active_on, true AS answers FROM questionnaire_responses_wide)
        USING (subject_id, active_on)
)
SELECT enrol_week, ((active_on - enrolled_on) // 7)::INTEGER AS week_number, enrolled,
    count(DISTINCT subject_id) FILTER (wears) AS wearing, count(DISTINCT subject_id) FILTER (answers) AS answering,
    count(DISTINCT subject_id) FILTER (wears AND answers) AS complete, complete / enrolled AS complete_share
FROM active JOIN intake USING (subject_id)
WHERE active_on >= enrolled_on
GROUP BY enrol_week, week_number, enrolled
