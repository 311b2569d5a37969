-- uses: logs, responses
WITH nights AS (
    SELECT * FROM logs WHERE is_main_log
    QUALIFY row_number() OVER (PARTITION BY subject_id, record_date ORDER BY load_timestamp) = 1
), earliest AS (
    SELECT * FROM responses
    QUALIFY row_number()
        OVER (PARTITION BY subject_id, recorded_date ORDER BY submitted_at, exported_at, response_pos) = 1
)
SELECT e.subject_id, e.recorded_date, minutes_asleep, efficiency, submitted_at, happiness_level, tiredness_level,
    greatest(load_timestamp, exported_at) AS joined_at
FROM earliest AS e JOIN nights AS n ON n.subject_id = e.subject_id AND n.record_date = e.recorded_date
