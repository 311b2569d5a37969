WITH flagged AS (
    SELECT *, epoch_us(started_at) - lag(epoch_us(started_at)) OVER (PARTITION BY subject_id ORDER BY started_at)
        > 600000000 AS opens
    FROM load_runs
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY subject_id ORDER BY started_at) AS burst FROM flagged
)
SELECT subject_id, min(started_at) AS burst_start, max(started_at) AS burst_end, count(*) AS runs,
    count(manual_date_to_load) AS manual_runs
FROM numbered
GROUP BY subject_id, burst
HAVING count(*) > 1
