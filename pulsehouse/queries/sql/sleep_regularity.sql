-- uses: logs
WITH nights AS (
    SELECT subject_id, record_date, ((epoch(start_time) + epoch(end_time)) / 2 - epoch(record_date)) / 60 AS midpoint
    FROM logs WHERE is_current AND is_main_log AND start_time < end_time
)
SELECT n.subject_id, count(*) AS nights, avg(n.midpoint) AS mean_midpoint, stddev_samp(n.midpoint) AS sd_midpoint,
    avg(n.midpoint) FILTER (isodow(n.record_date) > 5) - avg(n.midpoint) FILTER (isodow(n.record_date) <= 5)
        AS weekend_shift,
    avg(abs(n.midpoint - earlier.midpoint)) AS mean_nightly_change
FROM nights AS n
LEFT JOIN nights AS earlier ON earlier.subject_id = n.subject_id AND earlier.record_date = n.record_date - 1
GROUP BY n.subject_id
