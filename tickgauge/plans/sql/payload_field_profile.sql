WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS objects FROM {{messages}} WHERE payload IS NOT NULL
), fields AS (
    SELECT topic, msg_time, objects, unnest(json_keys(payload)) AS field, unnest(json_type(payload, '$.*')) AS kind
    FROM objects
)
SELECT topic, field,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE coalesce(lower(kind), 'null')
    END AS json_type,
    count(*) AS messages, count(*) / min(objects) AS share, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM fields
GROUP BY ALL
