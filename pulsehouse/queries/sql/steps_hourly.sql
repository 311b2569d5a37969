-- uses: activity_hours
SELECT subject_id, recorded_time, num_steps FROM activity_hours WHERE record_type = 'steps'
