-- uses: payloads
WITH per_type AS (
    SELECT subject_id, record_date, record_type, min(load_timestamp) AS first_load_at,
        min(load_timestamp) FILTER (usable) AS received_at
    FROM payloads GROUP BY ALL
), per_day AS (
    SELECT subject_id, record_date, min(first_load_at) AS first_load_at, max(received_at) AS last_received_at,
        coalesce(list(record_type) FILTER (received_at IS NOT NULL), []) AS received
    FROM per_type GROUP BY ALL
)
SELECT subject_id, record_date, first_load_at, len(received)::INTEGER AS types_received,
    coalesce(array_to_string([name FOR name IN ['calories', 'distance', 'heartrate', 'sedentary', 'sleep', 'steps']
        IF NOT list_contains(received, name)], ','), '') AS missing_types,
    if(len(received) = 6, last_received_at, NULL) AS completed_at
FROM per_day
