-- uses: payloads
SELECT subject_id, record_type, record_date, load_timestamp,
    CASE WHEN valid THEN 'landed'
        WHEN record_type IN ('sleep', 'steps', 'calories', 'distance', 'sedentary', 'heartrate') THEN 'bad_json'
        ELSE 'unknown_type' END AS status,
    copies, sha256(load_json) AS body_sha256
FROM payloads
