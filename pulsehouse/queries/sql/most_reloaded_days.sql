SELECT subject_id, record_date, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM wearable_payloads
GROUP BY subject_id, record_date
QUALIFY estimated_rows >= 0.005 * total_rows
