-- uses: activity_hours
SELECT subject_id, recorded_time, distance_in_meters FROM activity_hours WHERE record_type = 'distance'
