-- The first log and the totals of each valid sleep payload.
-- uses: payloads, logs
SELECT p.payload_id, p.record_date, p.load_timestamp, p.is_current, l.log_pos IS NOT NULL AS has_log,
    p.subject_id, recorded_date, duration, efficiency, end_time AS sleep_end_time, is_main_sleep, minutes_after_wakeup,
    minutes_asleep, minutes_awake, minutes_to_fall_asleep, start_time AS sleep_start_time, minutes_in_bed,
    TRY_CAST(regexp_extract(body ->> '$.summary.totalMinutesAsleep', '^ *[+-]?\d+ *$') AS SMALLINT)
        AS total_minutes_asleep,
    TRY_CAST(regexp_extract(body ->> '$.summary.totalSleepRecords', '^ *[+-]?\d+ *$') AS SMALLINT)
        AS total_sleep_records,
    TRY_CAST(regexp_extract(body ->> '$.summary.totalTimeInBed', '^ *[+-]?\d+ *$') AS SMALLINT) AS total_time_in_bed
FROM payloads AS p
LEFT JOIN logs AS l ON l.payload_id = p.payload_id AND l.log_pos = 0
WHERE valid AND record_type = 'sleep'
