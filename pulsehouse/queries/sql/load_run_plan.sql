-- uses: payloads
WITH planned AS (
    SELECT run_id, subject_id, timezone('America/Los_Angeles', started_at)::DATE AS today,
        if(manual_date_to_load IS NULL, today - 1,
            TRY_CAST(regexp_extract(manual_date_to_load, '^\d{4}-\d\d-\d\d$') AS DATE)) AS record_date,
        CASE WHEN record_date IS NULL THEN 'bad_date' WHEN today > token_expires_on THEN 'token_expired'
            ELSE 'ready' END AS status
    FROM load_runs LEFT JOIN subjects USING (subject_id)
)
SELECT run_id, r.subject_id, r.record_date, status, count(payload_id) FILTER (valid AND status = 'ready') AS payloads
FROM planned AS r LEFT JOIN payloads AS p ON p.subject_id = r.subject_id AND p.record_date = r.record_date
GROUP BY ALL
