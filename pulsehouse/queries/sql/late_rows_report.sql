-- uses: fact_rows
WITH offers AS (
    SELECT subject_id, record_type, load_timestamp, record_date, list(recorded_time) AS labels,
        greatest(TIMESTAMP '2023-02-21', max(max(recorded_time)) OVER (PARTITION BY subject_id, record_type
            ORDER BY load_timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark
    FROM fact_rows WHERE fact <> 'sleep_daily_summary'
    GROUP BY subject_id, record_type, load_timestamp, record_date
)
SELECT * EXCLUDE (labels), len([t FOR t IN labels IF t > mark]) AS appended,
    len([t FOR t IN labels IF t <= mark]) AS dropped
FROM offers
