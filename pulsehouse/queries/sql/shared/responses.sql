-- Each response with its ten typed answers and nothing inherited.
-- uses: boxed_responses
SELECT subject_id, exported_at, is_newest, response_pos, response_id, submitted_at, recorded_date,
    list_extract(COLUMNS('^(.*_(?:level|yday))$'), 1) AS "\1"
FROM boxed_responses
