-- The subjects whose time zone is an IANA Area/City name.
-- uses: known_zones
SELECT subject_id, time_zone AS home_zone FROM subjects JOIN known_zones USING (time_zone)
