-- Each distinct payload with its copies, and whether it is valid, usable and current.
WITH counted AS (
    SELECT *, count(*) AS copies FROM wearable_payloads GROUP BY ALL
), parsed AS (
    SELECT *,
        CASE WHEN record_type IN ('sleep', 'steps', 'calories', 'distance', 'sedentary', 'heartrate')
            AND json_valid(load_json) AND regexp_matches(load_json, '^\s*\{') THEN load_json::JSON END AS body,
        'activities-' || CASE record_type WHEN 'sedentary' THEN 'minutesSedentary' WHEN 'heartrate' THEN 'heart'
            ELSE record_type END AS member
    FROM counted
), dated AS (
    SELECT *, body IS NOT NULL AS valid,
        TRY_CAST(regexp_extract(body ->> ('/' || member || '/0/dateTime'), '^\d{4}-\d\d-\d\d$') AS DATE) AS header_date,
        coalesce(if(record_type = 'sleep', json_type(body, '$.sleep') = 'ARRAY', header_date = record_date), false)
            AS usable
    FROM parsed
)
SELECT *, row_number() OVER () AS payload_id,
    usable AND load_timestamp = max(load_timestamp) FILTER (usable)
        OVER (PARTITION BY subject_id, record_type, record_date) AS is_current
FROM dated
