-- All measures of each activity payload per hour, and for its whole day under a null recorded_time.
-- Means are rounded in integer arithmetic, on sums in units of the last decimal place.
-- uses: dataset_elements
WITH labelled AS (
    SELECT *, date_trunc('hour', sample_time) + INTERVAL 1 HOUR AS recorded_time
    FROM dataset_elements WHERE sample_time IS NOT NULL
), sums AS (
    SELECT payload_id, subject_id, record_type, record_date, load_timestamp, usable, is_current, recorded_time,
        sum(value) AS total, replace(sum(value)::VARCHAR, '.', '')::HUGEINT AS units,
        count(value)::HUGEINT * 10000000000000000 AS units_per_hundredth,
        max(value) AS highest, min(value) AS lowest, sum(mets) AS mets_total, count(mets) AS mets_count
    FROM labelled
    GROUP BY payload_id, subject_id, record_type, record_date, load_timestamp, usable, is_current,
        ROLLUP (recorded_time)
)
SELECT payload_id, subject_id, record_type, record_date, load_timestamp, usable, is_current, recorded_time,
    if(record_type = 'steps', total::BIGINT, NULL) AS num_steps,
    ((sign(mets_total) * ((abs(mets_total) * 200 + mets_count) // (2 * mets_count)))::BIGINT * 0.01)::DECIMAL(18, 2)
        AS avg_mets,
    if(record_type = 'calories', round(total, 2)::DECIMAL(18, 2), NULL) AS total_calories,
    if(record_type = 'distance', round(total * 1000, 2)::DECIMAL(18, 2), NULL) AS distance_in_meters,
    if(record_type = 'sedentary', TRY_CAST(total AS DECIMAL(28, 18)), NULL) AS minutes_sedentary,
    if(record_type = 'heartrate',
        (sign(units) * ((abs(units) * 2 + units_per_hundredth) // (2 * units_per_hundredth)))::BIGINT * 0.01,
        NULL)::DECIMAL(18, 2) AS avg_heartrate,
    if(record_type = 'heartrate', highest, NULL) AS max_heartrate,
    if(record_type = 'heartrate', lowest, NULL) AS min_heartrate
FROM sums
