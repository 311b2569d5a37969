-- uses: activity_hours
SELECT subject_id, recorded_time, avg_heartrate, max_heartrate, min_heartrate
FROM activity_hours WHERE record_type = 'heartrate'
