-- uses: payloads, fact_rows, questionnaire_backlog_replay
WITH dated AS (
    SELECT if(valid, 'landing', 'quarantine') AS table_name, subject_id, record_date AS day FROM payloads
    UNION ALL
    SELECT fact, subject_id, if(fact = 'sleep_daily_summary', recorded_time, recorded_time - INTERVAL 1 HOUR)::DATE
    FROM fact_rows
    UNION ALL
    SELECT 'survey_responses', subject_id, recorded_date FROM questionnaire_backlog_replay
), judged AS (
    SELECT *, day IS NULL OR day >= greatest(enrolled_on, DATE '2023-02-21') AS stays
    FROM dated LEFT JOIN subjects USING (subject_id)
)
SELECT table_name, subject_id, count(*) FILTER (NOT stays) AS rows_deleted, count(*) FILTER (stays) AS rows_kept,
    min(day) FILTER (stays) AS first_date
FROM judged
GROUP BY ALL
