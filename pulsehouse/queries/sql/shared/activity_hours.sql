-- The hourly rows of activity_measures.
-- uses: activity_measures
SELECT * FROM activity_measures WHERE recorded_time IS NOT NULL
