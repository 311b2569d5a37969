-- uses: fact_rows
SELECT fact, subject_id, record_date, recorded_time, value, load_timestamp
FROM fact_rows WHERE is_current AND fact <> 'sleep_daily_summary'
