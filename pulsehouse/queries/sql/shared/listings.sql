-- Each distinct usable listing with its elements.
WITH parsed AS (
    SELECT DISTINCT subject_id, exported_at, CASE WHEN json_valid(listing_json) THEN listing_json::JSON END AS body
    FROM form_listings
)
SELECT subject_id, exported_at, json_extract(body, '$.responses[*]') AS elements,
    exported_at = max(exported_at) OVER (PARTITION BY subject_id) AS is_newest
FROM parsed
WHERE json_type(body, '$.responses') = 'ARRAY'
