-- uses: sleep_summaries
SELECT * EXCLUDE (payload_id, record_date, load_timestamp, is_current, has_log) FROM sleep_summaries
