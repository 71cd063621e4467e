WITH members AS (
    SELECT fetched_at, record, unnest(json_keys(record)) AS field FROM {payload_records}
), typed AS (
    SELECT *, lower(json_type(record, '$."' || field || '"')) AS kind FROM members
)
SELECT field,
    CASE
        WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
        WHEN kind = 'varchar' THEN 'string'
        ELSE kind
    END AS json_type,
    count(*) AS records,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen,
    field IN (SELECT column_name FROM (DESCRIBE order_feed)) AS declared
FROM typed
GROUP BY field, json_type
