-- uses: dataset_elements
SELECT subject_id, record_type, load_timestamp, sample_time, value, mets
FROM dataset_elements WHERE sample_time IS NOT NULL
