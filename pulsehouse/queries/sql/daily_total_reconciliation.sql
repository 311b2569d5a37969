-- uses: payloads, stream_current_daily_totals
SELECT subject_id, record_type, record_date,
    TRY_CAST(regexp_extract(body ->> ('/' || member || '/0/value'), '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$')
        AS DECIMAL(28, 18)) AS device_total,
    samples, total AS sample_total, device_total - total AS difference,
    abs(difference) * 100 <= abs(device_total) AS agrees
FROM stream_current_daily_totals JOIN payloads USING (subject_id, record_type, record_date, load_timestamp)
