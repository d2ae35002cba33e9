SELECT tick_id, symbol, price, timestamp AS event_time, 'archive' AS origin FROM {{archived_ticks}}
UNION ALL
SELECT NULL, symbol, first(price ORDER BY msg_time, msg_partition, msg_offset), timestamp, 'topic'
FROM {{live_ticks}} ANTI JOIN {{archived_ticks}} USING (symbol, timestamp)
WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND price IS NOT NULL
GROUP BY symbol, timestamp
