-- uses: stage_wakes
SELECT subject_id, load_timestamp, log_id, level AS stage_level, start_time AS stage_start, end_time AS stage_end,
    wake_level, wake_start, wake_end, wake_pos IS NOT NULL AS interrupted
FROM stage_wakes WHERE log_pos = 0
