-- uses: fact_rows
SELECT fact, subject_id, recorded_time, value FROM fact_rows
