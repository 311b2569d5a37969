-- The last response of each subject and date in the newest listings.
-- uses: questionnaire_responses_wide
SELECT * FROM questionnaire_responses_wide
QUALIFY row_number() OVER (PARTITION BY subject_id, recorded_date ORDER BY submitted_at DESC, response_pos DESC) = 1
