-- Each stage with each short wake that it contains, or with nulls.
-- uses: spans
SELECT stage.*, wake.level AS wake_level, wake.start_time AS wake_start, wake.end_time AS wake_end,
    wake.element_pos AS wake_pos
FROM spans AS stage
LEFT JOIN (SELECT * FROM spans WHERE kind = 'short_wake') AS wake
    ON wake.payload_id = stage.payload_id AND wake.log_pos = stage.log_pos
    AND wake.start_time >= stage.start_time AND wake.end_time <= stage.end_time
WHERE stage.kind = 'stage'
