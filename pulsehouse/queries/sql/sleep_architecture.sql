-- uses: pieces
WITH kept AS (
    SELECT *, level IN ('light', 'deep', 'rem', 'asleep') AS sleeping
    FROM pieces WHERE is_current AND is_main_log AND seconds > 0
), nights AS (
    SELECT payload_id, subject_id, record_date, min(start_time) AS onset, max(end_time) AS final_wake,
        sum(seconds)::BIGINT AS asleep_seconds, sum(if(level = 'deep', seconds, 0)) / sum(seconds) AS deep_share,
        date_diff('second', min(start_time), min(start_time) FILTER (level = 'rem')) AS rem_latency_seconds
    FROM kept WHERE sleeping GROUP BY ALL
), interruptions AS (
    SELECT payload_id, start_time, end_time, seconds FROM kept JOIN nights USING (payload_id)
    WHERE NOT sleeping AND start_time >= onset AND end_time <= final_wake
), fresh AS (
    SELECT * FROM interruptions AS i
    ANTI JOIN interruptions AS o ON o.payload_id = i.payload_id AND o.end_time = i.start_time
)
SELECT subject_id, record_date, onset, final_wake, asleep_seconds,
    (SELECT coalesce(sum(seconds), 0)::BIGINT FROM interruptions AS i WHERE i.payload_id = n.payload_id)
        AS awake_seconds,
    (SELECT count(*) FROM fresh WHERE fresh.payload_id = n.payload_id) AS awakenings,
    deep_share, rem_latency_seconds
FROM nights AS n
