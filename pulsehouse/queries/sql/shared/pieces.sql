-- The timeline of every log.
-- uses: stage_wakes
WITH placed AS (
    SELECT *, lag(wake_end, 1, start_time) OVER in_stage AS resumed_at, lead(wake_pos) OVER in_stage IS NULL AS is_last
    FROM stage_wakes
    WINDOW in_stage AS (PARTITION BY payload_id, log_pos, element_pos ORDER BY wake_start, wake_end, wake_pos)
), candidates AS (
    SELECT payload_id, subject_id, record_date, load_timestamp, is_current, log_pos, is_main_log, log_id,
        unnest([
            {'level': level, 'since': start_time, 'until': end_time, 'kept': wake_pos IS NULL},
            {'level': level, 'since': resumed_at, 'until': wake_start, 'kept': resumed_at <> wake_start},
            {'level': wake_level, 'since': wake_start, 'until': wake_end, 'kept': wake_pos IS NOT NULL},
            {'level': level, 'since': wake_end, 'until': end_time, 'kept': is_last AND wake_end <> end_time}
        ]) AS piece
    FROM placed
)
SELECT * EXCLUDE (piece), piece.level AS level, piece.since AS start_time, piece.until AS end_time,
    date_diff('second', piece.since, piece.until) AS seconds
FROM candidates
WHERE piece.kept
