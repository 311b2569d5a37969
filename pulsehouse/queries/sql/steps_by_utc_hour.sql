-- A time that a clock change repeats is moved to its earlier occurrence, using the offset of the day before.
-- uses: home_zones, current_samples
WITH zoned AS (
    SELECT subject_id, value, sample_time, coalesce(home_zone, 'America/Los_Angeles') AS tz,
        to_timestamp(epoch(timezone(tz, sample_time - INTERVAL 24 HOUR)) + 86400) AS by_earlier_offset,
        if(timezone(tz, by_earlier_offset) = sample_time, by_earlier_offset, timezone(tz, sample_time)) AS instant
    FROM current_samples LEFT JOIN home_zones USING (subject_id)
    WHERE record_type = 'steps'
)
SELECT to_timestamp((floor(epoch(instant) / 3600) + 1) * 3600) AS hour_end, sum(value)::BIGINT AS num_steps,
    count(*) AS samples, count(DISTINCT subject_id) AS subject_count
FROM zoned
GROUP BY ALL
