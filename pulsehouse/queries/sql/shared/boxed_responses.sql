-- Each response with its ten answers as one-element lists: an unanswered one is null, an unreadable one [null].
-- uses: raw_responses, answers
WITH typed AS (
    SELECT subject_id, exported_at, response_pos, question_id,
        [TRY_CAST(regexp_extract(texts[1], '^ *[+-]?\d+ *$') AS SMALLINT)] AS number,
        [len(texts) = 2 OR texts[1] IS NOT DISTINCT FROM 'Breakfast'] AS breakfast,
        [len(texts) = 2 OR texts[1] IS DISTINCT FROM 'Breakfast'] AS lunch
    FROM answers
)
SELECT subject_id, exported_at, is_newest, response_pos, response_id, submitted_at,
    timezone('America/Los_Angeles', submitted_at)::DATE AS recorded_date,
    any_value(number) FILTER (question_id = '410109da') AS motivated_level,
    any_value(number) FILTER (question_id = '361dcf07') AS happiness_level,
    any_value(number) FILTER (question_id = '6a8fa3ad') AS tiredness_level,
    any_value(breakfast) FILTER (question_id = '3601998b') AS breakfast_yday,
    any_value(lunch) FILTER (question_id = '3601998b') AS lunch_yday,
    any_value(number) FILTER (question_id = '1160410d') AS snack_amount_yday,
    any_value(number) FILTER (question_id = '1ea6a5ab') AS minutes_assignments_yday,
    any_value(number) FILTER (question_id = '1672a6b8') AS minutes_self_study_yday,
    any_value(number) FILTER (question_id = '08c1b8d3') AS minutes_job_hunting_yday,
    any_value(number) FILTER (question_id = '71e0aae8') AS minutes_exercises_yday
FROM raw_responses
LEFT JOIN typed USING (subject_id, exported_at, response_pos)
GROUP BY subject_id, exported_at, is_newest, response_pos, response_id, submitted_at
