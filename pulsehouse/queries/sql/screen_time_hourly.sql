-- Time is cut at every start and end of a session and at every five minutes within one.
-- uses: home_zones
WITH sound AS (
    SELECT DISTINCT session_id, subject_id, app, epoch_us(start_time) AS opens, epoch_us(end_time) AS closes
    FROM app_sessions WHERE epoch_us(end_time) - epoch_us(start_time) BETWEEN 1 AND 86400000000
), cuts AS (
    SELECT DISTINCT subject_id, unnest([opens, closes] || range(opens - opens % 300000000, closes, 300000000)) AS cut
    FROM sound
), stretches AS (
    SELECT subject_id, cut, lead(cut) OVER (PARTITION BY subject_id ORDER BY cut) - cut AS micros,
        date_trunc('hour', timezone(coalesce(home_zone, 'America/Los_Angeles'), make_timestamptz(cut)))
            + INTERVAL 1 HOUR AS recorded_time
    FROM cuts LEFT JOIN home_zones USING (subject_id)
), used AS (
    SELECT * FROM stretches JOIN sound USING (subject_id) WHERE cut >= opens AND cut < closes
), minutes AS (
    SELECT subject_id, recorded_time, sum(micros) / 6e7 AS screen_minutes
    FROM (SELECT DISTINCT subject_id, recorded_time, cut, micros FROM used) GROUP BY ALL
), counts AS (
    SELECT subject_id, recorded_time, count(DISTINCT session_id) AS sessions FROM used GROUP BY ALL
), top_apps AS (
    SELECT subject_id, recorded_time, app AS top_app
    FROM (SELECT DISTINCT subject_id, recorded_time, app, cut, micros FROM used WHERE app IS NOT NULL)
    GROUP BY subject_id, recorded_time, app
    QUALIFY row_number() OVER (PARTITION BY subject_id, recorded_time ORDER BY sum(micros) DESC, app) = 1
)
SELECT * FROM minutes JOIN counts USING (subject_id, recorded_time) LEFT JOIN top_apps USING (subject_id, recorded_time)
