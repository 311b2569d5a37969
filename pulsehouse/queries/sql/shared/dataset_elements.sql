-- Every dataset element of the valid activity payloads that have a header date.
-- uses: payloads
WITH datasets AS MATERIALIZED (
    SELECT payload_id, subject_id, record_type, record_date, load_timestamp, usable, is_current, header_date,
        body ->> ('/' || member || '-intraday/datasetType') AS dataset_type,
        body ->> ('/' || member || '-intraday/datasetInterval') AS interval_text,
        json_extract(body -> ('/' || member || '-intraday/dataset'), '$[*]') AS dataset
    FROM payloads
    WHERE valid AND record_type <> 'sleep' AND header_date IS NOT NULL
), elements AS (
    SELECT * EXCLUDE (dataset), unnest(dataset) AS element FROM datasets
), texts AS (
    SELECT *,
        regexp_extract(element ->> 'time', '^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$') AS time_text,
        trim(regexp_extract(element ->> 'value', '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$')) AS value_text
    FROM elements
)
SELECT payload_id, subject_id, record_type, record_date, load_timestamp, usable, is_current, dataset_type,
    TRY_CAST(regexp_extract(interval_text, '^ *[+-]?\d+ *$') AS INTEGER) AS dataset_interval,
    header_date + TRY_CAST(time_text AS TIME) AS sample_time,
    CASE record_type
        WHEN 'steps' THEN TRY_CAST(regexp_extract(value_text, '^[+-]?\d+$') AS INTEGER)
        WHEN 'calories' THEN TRY_CAST(value_text AS DECIMAL(10, 3))
        ELSE TRY_CAST(value_text AS DECIMAL(28, 18))
    END AS value,
    if(record_type = 'calories', TRY_CAST(regexp_extract(element ->> 'mets', '^ *[+-]?\d+ *$') AS SMALLINT), NULL)
        AS mets
FROM texts
