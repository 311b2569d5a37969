-- uses: factor_values
WITH grid AS (
    SELECT unnest(['minutes_asleep', 'efficiency', 'bedtime_minutes', 'steps_yday', 'sedentary_yday', 'heartrate_yday',
        'minutes_exercises_yday', 'breakfast_yday']) AS factor
), sides AS (
    SELECT factor, if(mood = 'happy', value, NULL) AS happy, if(mood = 'sad', value, NULL) AS sad
    FROM grid LEFT JOIN factor_values USING (factor)
)
SELECT factor, count(happy) AS happy_n, count(sad) AS sad_n, avg(happy) AS happy_mean, avg(sad) AS sad_mean,
    (avg(happy) - avg(sad)) / nullif(sqrt((var_samp(happy) + var_samp(sad)) / 2), 0) AS effect_size
FROM sides
GROUP BY factor
