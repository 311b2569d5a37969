-- uses: payloads
WITH RECURSIVE nodes AS (
    SELECT payload_id, '$' AS path, body AS node FROM payloads WHERE valid
    UNION ALL
    SELECT payload_id,
        path || if(json_type(node) = 'ARRAY', '[]', '.' || unnest(json_keys(node))),
        unnest(if(json_type(node) = 'ARRAY', json_extract(node, '$[*]'), json_extract(node, '$.*')))
    FROM nodes WHERE json_type(node) IN ('ARRAY', 'OBJECT')
), shapes AS (
    SELECT DISTINCT payload_id, path,
        CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE coalesce(lower(json_type(node)), 'null') END AS kind
    FROM nodes WHERE path <> '$'
)
SELECT record_type, path, kind, count(*) AS payloads, min(load_timestamp) AS first_seen_at,
    max(load_timestamp) AS last_seen_at
FROM shapes JOIN payloads USING (payload_id)
GROUP BY ALL
