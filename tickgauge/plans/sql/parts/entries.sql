-- Every element of a packed message and every flat message, of both result topics.
WITH laid_out AS (
    SELECT *, CASE WHEN json_type(payload, '$.windows') = 'ARRAY' THEN 'packed' ELSE 'flat' END AS layout
    FROM {{stamped_messages}}
    WHERE topic <> 'tick_messages'
), listed AS (
    SELECT *,
        CASE
            WHEN layout = 'packed' THEN json_extract(payload, '$.windows[*]')
            WHEN (payload ->> 'window') IS NOT NULL THEN [payload::JSON]
        END AS elements
    FROM laid_out
)
SELECT topic, msg_partition, msg_offset, msg_time, position::INTEGER AS position, layout, timestamp, symbol,
    entry ->> 'window' AS "window",
    try_cast(entry ->> 'avg_price' AS DOUBLE) AS avg_price,
    try_cast(entry ->> 'std_price' AS DOUBLE) AS std_price,
    try_cast(entry ->> 'zscore_price' AS DOUBLE) AS zscore_price
FROM (SELECT *, unnest(elements) AS entry, generate_subscripts(elements, 1) - 1 AS position FROM listed)
