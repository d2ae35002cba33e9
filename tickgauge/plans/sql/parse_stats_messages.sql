SELECT msg_partition, msg_offset, position, layout, timestamp, symbol, "window", avg_price, std_price
FROM {{entries}}
WHERE topic = 'stats_messages'
