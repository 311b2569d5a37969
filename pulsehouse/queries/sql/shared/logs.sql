-- Every log of the valid sleep payloads, typed.
-- uses: payloads
WITH arrays AS (
    SELECT *, json_extract(body, '$.sleep[*]') AS all_logs FROM payloads WHERE valid AND record_type = 'sleep'
), numbered AS (
    SELECT payload_id, subject_id, record_date, load_timestamp, is_current,
        unnest(all_logs) AS log, (generate_subscripts(all_logs, 1) - 1)::INTEGER AS log_pos,
        '^ *[+-]?\d+ *$' AS whole, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.000$' AS wall_clock
    FROM arrays
)
SELECT payload_id, subject_id, record_date, load_timestamp, is_current, log, log_pos,
    log ->> 'logId' AS log_id,
    TRY_CAST(regexp_extract(log ->> 'dateOfSleep', '^\d{4}-\d\d-\d\d$') AS DATE) AS recorded_date,
    TRY_CAST(regexp_extract(log ->> 'startTime', wall_clock) AS TIMESTAMP) AS start_time,
    TRY_CAST(regexp_extract(log ->> 'endTime', wall_clock) AS TIMESTAMP) AS end_time,
    trunc(TRY_CAST(regexp_extract(log ->> 'duration', whole) AS INTEGER) / 60000)::INTEGER AS duration,
    CASE log ->> 'isMainSleep' WHEN 'true' THEN true WHEN 'false' THEN false END AS is_main_sleep,
    TRY_CAST(regexp_extract(log ->> 'efficiency', whole) AS SMALLINT) AS efficiency,
    TRY_CAST(regexp_extract(log ->> 'minutesAfterWakeup', whole) AS SMALLINT) AS minutes_after_wakeup,
    TRY_CAST(regexp_extract(log ->> 'minutesAsleep', whole) AS SMALLINT) AS minutes_asleep,
    TRY_CAST(regexp_extract(log ->> 'minutesAwake', whole) AS SMALLINT) AS minutes_awake,
    TRY_CAST(regexp_extract(log ->> 'minutesToFallAsleep', whole) AS SMALLINT) AS minutes_to_fall_asleep,
    TRY_CAST(regexp_extract(log ->> 'timeInBed', whole) AS SMALLINT) AS minutes_in_bed,
    log_pos = min(log_pos) FILTER ((log ->> 'isMainSleep') = 'true') OVER (PARTITION BY payload_id) AS is_main_log
FROM numbered
