-- The samples with a value in current payloads.
-- uses: dataset_elements
SELECT * FROM dataset_elements WHERE is_current AND sample_time IS NOT NULL AND value IS NOT NULL
