-- Each hour's share of the steps of the current days with a positive total. Hours without values have no row.
-- uses: current_samples
SELECT subject_id, record_date, hour(sample_time) AS hour_of_day,
    sum(value)::DOUBLE / sum(sum(value)) OVER whole_day AS share
FROM current_samples
WHERE record_type = 'steps'
GROUP BY subject_id, record_date, hour_of_day
WINDOW whole_day AS (PARTITION BY subject_id, record_date)
QUALIFY sum(sum(value)) OVER whole_day > 0
