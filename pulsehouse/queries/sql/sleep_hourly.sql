-- uses: sleep_hours
SELECT subject_id, recorded_time, light, rem, deep, wake FROM sleep_hours
