-- uses: answers
WITH answer_values AS (
    SELECT subject_id, response_pos, question_id, (generate_subscripts(texts, 1) - 1)::INTEGER AS value_pos,
        unnest(texts) AS answer_text
    FROM answers WHERE is_newest
), numbers AS (
    SELECT *, TRY_CAST(regexp_extract(answer_text, '^ *[+-]?\d+ *$') AS SMALLINT) AS number FROM answer_values
)
SELECT subject_id, response_pos, question_id, value_pos, question_name, answer_text,
    CASE WHEN kind IS NULL THEN 'unknown_question' WHEN kind = 'checkbox' THEN 'ok'
        WHEN number IS NULL THEN 'unreadable'
        WHEN number < min_value OR number > max_value THEN 'out_of_range' ELSE 'ok' END AS status
FROM numbers LEFT JOIN form_questions USING (question_id)
