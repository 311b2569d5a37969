-- uses: factor_values
WITH pairs AS (
    SELECT subject_id, factor, value, unnest(['motivated_level', 'happiness_level', 'tiredness_level']) AS outcome,
        unnest([motivated_level, happiness_level, tiredness_level]) AS rating
    FROM factor_values WHERE factor NOT IN ('minutes_exercises_yday', 'breakfast_yday')
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY subject_id, outcome, factor ORDER BY rating)
            + (count(*) OVER (PARTITION BY subject_id, outcome, factor, rating) - 1) / 2 AS rating_rank,
        rank() OVER (PARTITION BY subject_id, outcome, factor ORDER BY value)
            + (count(*) OVER (PARTITION BY subject_id, outcome, factor, value) - 1) / 2 AS value_rank
    FROM pairs WHERE rating IS NOT NULL AND value IS NOT NULL
), raw AS (
    SELECT subject_id, outcome, factor, count(*) AS mornings, corr(rating, value) AS of_values,
        corr(rating_rank, value_rank) AS of_ranks, count(DISTINCT rating) > 1 AND count(DISTINCT value) > 1 AS varies
    FROM ranked GROUP BY ALL HAVING count(*) >= 5
)
SELECT subject_id, outcome, factor, mornings,
    CASE WHEN varies THEN if(abs(of_values) < 1e-9, 0, of_values) END AS pearson,
    CASE WHEN varies THEN if(abs(of_ranks) < 1e-9, 0, of_ranks) END AS spearman
FROM raw
