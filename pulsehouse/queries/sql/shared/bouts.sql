-- The maximal stretches covered by still (sedentary) or brisk (steps) samples, by counting open samples.
-- uses: current_samples
WITH edges AS (
    SELECT subject_id, record_type, unnest([sample_time, sample_time + to_minutes(dataset_interval)]) AS edge,
        unnest([1, -1]) AS change
    FROM current_samples
    WHERE dataset_type = 'minute' AND dataset_interval > 0
        AND value >= dataset_interval::BIGINT * CASE record_type WHEN 'sedentary' THEN 1 WHEN 'steps' THEN 100 END
), turns AS (
    SELECT subject_id, record_type, edge,
        sum(sum(change)) OVER (PARTITION BY subject_id, record_type ORDER BY edge) AS open_samples
    FROM edges
    GROUP BY subject_id, record_type, edge
    QUALIFY open_samples IN (0, sum(change))
)
SELECT subject_id, record_type, edge AS bout_start,
    lead(edge) OVER (PARTITION BY subject_id, record_type ORDER BY edge) AS bout_end
FROM turns
QUALIFY open_samples > 0
