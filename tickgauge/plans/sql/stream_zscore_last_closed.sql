SELECT t.msg_partition, t.msg_offset, t.timestamp, t.symbol, price, s."window", {{price_zscore}} AS zscore_price
FROM (SELECT *, time_bucket(size, timestamp) AS opened FROM {{live_ticks}}, {{window_sizes}}) t
JOIN {{published_stats}} s ON s.symbol = t.symbol AND s."window" = t."window" AND s.timestamp = t.opened
