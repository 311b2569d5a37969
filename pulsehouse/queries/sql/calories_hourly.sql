-- uses: activity_hours
SELECT subject_id, recorded_time, avg_mets, total_calories FROM activity_hours WHERE record_type = 'calories'
