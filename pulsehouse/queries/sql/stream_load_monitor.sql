-- uses: payloads
WITH windowed AS (
    SELECT to_timestamp((epoch_us(load_timestamp) // 21600000000 - unnest([0, 1, 2, 3])) * 21600) AS window_start,
        if(record_type IN ('sleep', 'steps', 'calories', 'distance', 'sedentary', 'heartrate'), record_type, 'other')
            AS record_type,
        usable, timezone('America/Los_Angeles', load_timestamp)::DATE - record_date AS days_after
    FROM payloads
)
SELECT window_start, record_type, count(*) AS payloads, count(*) FILTER (NOT usable) AS failed,
    count(*) FILTER (days_after > 1) AS late
FROM windowed
GROUP BY ALL
