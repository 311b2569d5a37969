-- uses: raw_responses, answers
WITH questions(question_id, question_name) AS (
    VALUES ('410109da', 'motivated_level'), ('361dcf07', 'happiness_level'), ('6a8fa3ad', 'tiredness_level'),
        ('3601998b', 'meals_yday'), ('1160410d', 'snack_amount_yday'), ('1ea6a5ab', 'minutes_assignments_yday'),
        ('1672a6b8', 'minutes_self_study_yday'), ('08c1b8d3', 'minutes_job_hunting_yday'),
        ('71e0aae8', 'minutes_exercises_yday')
), cells AS (
    SELECT subject_id, response_pos, submitted_at, question_name, texts
    FROM (SELECT * FROM raw_responses, questions WHERE is_newest)
    LEFT JOIN answers USING (subject_id, exported_at, response_pos, question_id)
)
SELECT skipped.subject_id, skipped.response_pos, skipped.question_name, source.response_pos AS source_pos,
    source.texts[1] AS carried_text, source.submitted_at > skipped.submitted_at AS source_is_later
FROM (SELECT * FROM cells WHERE texts IS NULL) AS skipped
ASOF LEFT JOIN (SELECT * FROM cells WHERE texts IS NOT NULL) AS source
    ON source.subject_id = skipped.subject_id AND source.question_name = skipped.question_name
    AND source.response_pos < skipped.response_pos
