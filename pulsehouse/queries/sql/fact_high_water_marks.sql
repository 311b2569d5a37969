-- uses: fact_rows
WITH grid AS (
    SELECT unnest(['steps', 'calories', 'distance', 'sedentary', 'heartrate', 'sleep', 'sleep_daily_summary']) AS fact,
        subject_id
    FROM (SELECT subject_id FROM subjects UNION SELECT subject_id FROM wearable_payloads)
), marks AS (
    SELECT fact, subject_id, coalesce(max(recorded_time), '2023-02-21') AS mark,
        max(recorded_time) IS NULL AS from_floor
    FROM grid LEFT JOIN fact_rows USING (fact, subject_id) GROUP BY ALL
)
SELECT *, date_diff('second', mark, max(mark) OVER (PARTITION BY fact)) // 3600 AS hours_behind FROM marks
