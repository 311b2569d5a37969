-- uses: known_zones
WITH latest AS (
    SELECT * FROM weather_observations
    QUALIFY row_number() OVER (PARTITION BY station_id, observed_at ORDER BY load_timestamp DESC) = 1
), hours AS (
    SELECT time_zone, date_trunc('hour', timezone(time_zone, observed_at)) AS hour, list(station_id) AS stations,
        avg(temperature_c) FILTER (temperature_c BETWEEN -90 AND 60) AS temperature_c,
        avg(rain_mm) FILTER (rain_mm BETWEEN 0 AND 400) AS rain_mm,
        avg(cloud_share) FILTER (cloud_share BETWEEN 0 AND 1) AS cloud_share
    FROM latest JOIN known_zones USING (time_zone)
    GROUP BY ALL
)
SELECT time_zone, hour::DATE AS local_date, list_unique(flatten(list(stations)))::BIGINT AS stations,
    len(flatten(list(stations))) AS reports,
    if(abs(avg(temperature_c)) < 1e-9, 0, avg(temperature_c)) AS temperature_c,
    if(sum(rain_mm) < 1e-9, 0, sum(rain_mm)) AS rain_mm,
    if(avg(cloud_share) < 1e-9, 0, avg(cloud_share)) AS cloud_share
FROM hours
GROUP BY time_zone, local_date
