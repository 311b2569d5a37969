-- The transition matrix is squared 24 times, after which every row is the steady state.
-- uses: sleep_stage_transitions
WITH RECURSIVE levels AS (
    SELECT unnest(['light', 'rem', 'deep', 'wake']) AS level
), staged AS (
    SELECT * FROM sleep_stage_transitions WHERE from_level IN (FROM levels) AND to_level IN (FROM levels)
), grid AS (
    SELECT DISTINCT subject_id, a.level AS from_level, b.level AS to_level FROM staged, levels AS a, levels AS b
), powers AS (
    SELECT 0 AS squarings, subject_id, from_level, to_level,
        coalesce(transitions + 1, 1) / sum(coalesce(transitions + 1, 1)) OVER (PARTITION BY subject_id, from_level) AS p
    FROM grid LEFT JOIN staged USING (subject_id, from_level, to_level)
    UNION ALL
    SELECT a.squarings + 1, a.subject_id, a.from_level, b.to_level, sum(a.p * b.p)
    FROM powers AS a JOIN powers AS b ON b.subject_id = a.subject_id AND b.from_level = a.to_level
    WHERE a.squarings < 24
    GROUP BY ALL
)
SELECT subject_id, to_level AS level, p / sum(p) OVER (PARTITION BY subject_id) AS steady_share
FROM powers WHERE squarings = 24 AND from_level = 'light'
