-- uses: activity_hours
SELECT subject_id, recorded_time, minutes_sedentary FROM activity_hours WHERE record_type = 'sedentary'
