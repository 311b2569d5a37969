-- uses: activity_hours
WITH centred AS (
    SELECT subject_id, recorded_time, avg_heartrate, (avg_heartrate * 100)::DOUBLE AS hundredths,
        median((avg_heartrate * 100)::DOUBLE) OVER (PARTITION BY subject_id, hour(recorded_time)) AS usual
    FROM activity_hours WHERE is_current AND avg_heartrate IS NOT NULL
), scaled AS (
    SELECT *, median(abs(hundredths - usual)) OVER same_hour AS deviation, count(*) OVER same_hour AS observed
    FROM centred
    WINDOW same_hour AS (PARTITION BY subject_id, hour(recorded_time))
)
SELECT subject_id, recorded_time, avg_heartrate, usual / 100 AS usual_heartrate, deviation / 100 AS spread,
    (hundredths - usual) / deviation AS score
FROM scaled WHERE observed >= 7 AND deviation > 0 AND abs(hundredths - usual) > 5 * deviation
