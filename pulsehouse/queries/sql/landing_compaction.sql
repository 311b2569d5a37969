-- uses: payloads
SELECT subject_id, record_type, record_date, max(load_timestamp) AS load_timestamp,
    sha256(arg_max(load_json, load_timestamp)) AS body_sha256,
    count(*) AS usable_loads, count(DISTINCT load_json) AS distinct_bodies
FROM payloads WHERE usable
GROUP BY subject_id, record_type, record_date
