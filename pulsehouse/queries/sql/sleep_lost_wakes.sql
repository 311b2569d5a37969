-- uses: spans, stage_wakes
WITH lost AS (
    SELECT * FROM spans AS w
    ANTI JOIN stage_wakes AS s ON s.payload_id = w.payload_id AND s.log_pos = w.log_pos AND s.wake_pos = w.element_pos
    WHERE kind = 'short_wake' AND is_current AND log_pos = 0
), touching AS (
    SELECT w.*, if(s.kind IS NULL, 0,
        date_diff('second', greatest(s.start_time, w.start_time), least(s.end_time, w.end_time))) AS shared
    FROM lost AS w LEFT JOIN (SELECT * FROM spans WHERE kind = 'stage') AS s USING (payload_id, log_pos)
)
SELECT subject_id, record_date, element_pos, start_time, end_time, count(*) FILTER (shared > 0) AS stages_touched,
    sum(greatest(shared, 0))::BIGINT AS overlap_seconds, if(stages_touched = 0, 'outside', 'straddles') AS reason
FROM touching
GROUP BY subject_id, record_date, element_pos, start_time, end_time
