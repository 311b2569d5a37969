-- The IANA Area/City names.
SELECT DISTINCT name AS time_zone FROM pg_timezone_names()
WHERE split_part(name, '/', 1) IN
    ('Africa', 'America', 'Antarctica', 'Arctic', 'Asia', 'Atlantic', 'Australia', 'Europe', 'Indian', 'Pacific')
