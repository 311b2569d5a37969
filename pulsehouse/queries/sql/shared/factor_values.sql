-- The eight factors of each morning, one per row.
-- uses: morning_factors
SELECT subject_id, mood, motivated_level, happiness_level, tiredness_level,
    unnest(['minutes_asleep', 'efficiency', 'bedtime_minutes', 'steps_yday', 'sedentary_yday', 'heartrate_yday',
        'minutes_exercises_yday', 'breakfast_yday']) AS factor,
    unnest([minutes_asleep, efficiency, bedtime_minutes, steps_yday, sedentary_yday::DOUBLE, heartrate_yday::DOUBLE,
        minutes_exercises_yday, breakfast_yday::INTEGER]) AS value
FROM morning_factors
