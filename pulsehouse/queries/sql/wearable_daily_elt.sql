-- Every run is offered all rows landed so far.
-- uses: fact_rows
WITH built AS (
    SELECT * FROM fact_rows WHERE record_date NOT IN ('2023-03-01', '2023-03-26')
), after_scheduled AS (
    SELECT * FROM built
    UNION ALL
    SELECT * FROM fact_rows AS offered
    WHERE record_date <> '2023-03-01' AND recorded_time > (
        SELECT coalesce(max(recorded_time), '2023-02-21') FROM built AS kept
        WHERE kept.fact = offered.fact AND kept.subject_id = offered.subject_id)
)
SELECT fact, subject_id, recorded_time, value FROM after_scheduled
UNION ALL
SELECT fact, subject_id, recorded_time, value FROM fact_rows AS offered
WHERE recorded_time > (
    SELECT coalesce(max(recorded_time), '2023-02-21') FROM after_scheduled AS kept
    WHERE kept.fact = offered.fact AND kept.subject_id = offered.subject_id)
