-- The values of each answered question of each response.
-- uses: raw_responses
WITH entries AS (
    SELECT subject_id, exported_at, is_newest, response_pos,
        unnest(json_extract(response, '$.answers.*')) AS entry,
        generate_subscripts(json_extract(response, '$.answers.*'), 1) AS entry_pos
    FROM raw_responses
)
SELECT subject_id, exported_at, is_newest, response_pos, entry ->> 'questionId' AS question_id,
    [item ->> 'value' FOR item IN json_extract(entry, '$.textAnswers.answers[*]')] AS texts
FROM entries
WHERE question_id IS NOT NULL AND len(texts) > 0
QUALIFY entry_pos = max(entry_pos) OVER (PARTITION BY subject_id, exported_at, response_pos, question_id)
