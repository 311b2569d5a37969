-- uses: current_samples
WITH consecutive AS (
    SELECT subject_id, lag(sample_time) OVER (PARTITION BY subject_id ORDER BY sample_time) AS gap_start,
        sample_time AS gap_end
    FROM current_samples WHERE record_type = 'heartrate'
)
SELECT *, date_diff('second', gap_start, gap_end) AS gap_seconds,
    greatest(gap_end::DATE - gap_start::DATE - 1, 0)::INTEGER AS whole_days
FROM consecutive WHERE gap_seconds > 1800
