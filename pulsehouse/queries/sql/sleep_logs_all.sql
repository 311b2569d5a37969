-- uses: logs
SELECT subject_id, record_date, log_pos, log_id, is_main_sleep, start_time, end_time, duration, minutes_asleep,
    efficiency, minutes_asleep / nullif(sum(minutes_asleep) OVER (PARTITION BY payload_id), 0) AS asleep_share
FROM logs WHERE is_current
