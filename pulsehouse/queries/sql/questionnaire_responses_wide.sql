-- uses: responses
SELECT * EXCLUDE (exported_at, is_newest) FROM responses WHERE is_newest
