-- Every response of every usable listing.
-- uses: listings
WITH numbered AS (
    SELECT subject_id, exported_at, is_newest, unnest(elements) AS response,
        (generate_subscripts(elements, 1) - 1)::INTEGER AS response_pos
    FROM listings
)
SELECT *, response ->> 'responseId' AS response_id,
    TRY_CAST(regexp_extract(response ->> 'lastSubmittedTime',
        '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z$') AS TIMESTAMPTZ) AS submitted_at
FROM numbered
WHERE submitted_at IS NOT NULL
