-- uses: responses
WITH versions AS (
    SELECT subject_id, response_id, submitted_at, exported_at, happiness_level,
        [motivated_level, happiness_level, tiredness_level, breakfast_yday::INTEGER, lunch_yday::INTEGER,
            snack_amount_yday, minutes_assignments_yday, minutes_self_study_yday, minutes_job_hunting_yday,
            minutes_exercises_yday] AS cells
    FROM responses
    WHERE response_id IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY subject_id, response_id, submitted_at ORDER BY exported_at, response_pos) = 1
), ordered AS (
    SELECT *, (row_number() OVER by_time)::INTEGER AS version, lead(submitted_at) OVER by_time AS valid_to,
        lag(cells) OVER by_time AS cells_before
    FROM versions
    WINDOW by_time AS (PARTITION BY subject_id, response_id ORDER BY submitted_at)
)
SELECT subject_id, response_id, version, submitted_at AS valid_from, valid_to, exported_at AS first_seen_at,
    happiness_level,
    if(version > 1, len([i FOR i IN range(1, 11) IF cells[i] IS DISTINCT FROM cells_before[i]]), NULL)::INTEGER
        AS changed_answers
FROM ordered
