-- uses: responses
SELECT subject_id, response_id, submitted_at, recorded_date, COLUMNS('_(level|yday)$'),
    min(exported_at) OVER (PARTITION BY subject_id, response_id) AS first_seen_at,
    exported_at AS last_seen_at, NOT is_newest AS deleted
FROM responses
WHERE response_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subject_id, response_id ORDER BY exported_at DESC, response_pos DESC) = 1
