SELECT msg_partition, msg_offset, payload ->> 'symbol' AS symbol, payload ->> 'price' AS price,
    payload ->> 'timestamp' AS timestamp
FROM {{messages}}
WHERE topic = 'tick_messages'
