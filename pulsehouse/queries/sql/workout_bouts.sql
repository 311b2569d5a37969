-- uses: bouts, current_samples
WITH bout_days AS MATERIALIZED (
    SELECT subject_id, bout_start, bout_end,
        unnest(generate_series(bout_start::DATE, bout_end::DATE, INTERVAL 1 DAY))::DATE AS record_date
    FROM bouts WHERE record_type = 'steps' AND date_diff('second', bout_start, bout_end) >= 600
)
SELECT subject_id, bout_start, bout_end, sum(value) FILTER (record_type = 'steps')::BIGINT AS num_steps,
    sum(value) FILTER (record_type = 'distance')::DOUBLE AS distance_km,
    avg(value) FILTER (record_type = 'heartrate') AS avg_heartrate,
    max(value) FILTER (record_type = 'heartrate')::DOUBLE AS max_heartrate
FROM bout_days JOIN current_samples USING (subject_id, record_date)
WHERE sample_time >= bout_start AND sample_time < bout_end
GROUP BY ALL
