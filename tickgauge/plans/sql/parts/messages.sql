-- The messages of all three topics; payload is null unless it is one JSON object in UTF-8.
SELECT topic, msg_partition, msg_offset, make_timestamp(epoch_us(msg_time)) AS msg_time, msg_key, msg_value,
    CASE WHEN encode(content) = msg_value AND json_valid(content) AND regexp_matches(content, '^\s*\{')
        THEN content
    END AS payload
FROM (
    SELECT *, decode(msg_value, 'replace') AS content
    FROM (
        SELECT 'tick_messages' AS topic, * FROM tick_messages
        UNION ALL SELECT 'stats_messages', * FROM stats_messages
        UNION ALL SELECT 'zscore_messages', * FROM zscore_messages
    )
)
