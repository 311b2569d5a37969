-- uses: spans
SELECT subject_id, load_timestamp, log_pos, kind, element_pos, log_id, level, start_time, end_time, seconds FROM spans
