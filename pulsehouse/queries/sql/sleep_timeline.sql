-- uses: pieces
SELECT subject_id, log_id, level, start_time, end_time, load_timestamp FROM pieces WHERE log_pos = 0
