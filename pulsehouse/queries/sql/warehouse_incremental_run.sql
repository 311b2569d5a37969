-- Every run is offered all rows loaded so far.
-- uses: fact_rows
WITH after_first AS (
    SELECT * FROM fact_rows WHERE load_timestamp < TIMESTAMPTZ '2023-02-17 00:00:00Z'
), after_second AS (
    SELECT * FROM after_first
    UNION ALL
    SELECT * FROM fact_rows AS offered
    WHERE load_timestamp < TIMESTAMPTZ '2023-03-10 00:00:00Z' AND recorded_time > (
        SELECT coalesce(max(recorded_time), '2023-02-21') FROM after_first AS kept
        WHERE kept.fact = offered.fact AND kept.subject_id = offered.subject_id)
)
SELECT fact, subject_id, recorded_time, value FROM after_second
UNION ALL
SELECT fact, subject_id, recorded_time, value FROM fact_rows AS offered
WHERE recorded_time > (
    SELECT coalesce(max(recorded_time), '2023-02-21') FROM after_second AS kept
    WHERE kept.fact = offered.fact AND kept.subject_id = offered.subject_id)
