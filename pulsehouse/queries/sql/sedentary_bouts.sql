-- uses: bouts
SELECT subject_id, bout_start, bout_end, date_diff('second', bout_start, bout_end) / 60 AS bout_minutes
FROM bouts WHERE record_type = 'sedentary' AND bout_minutes >= 60
