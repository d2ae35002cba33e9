SELECT t.msg_partition, t.msg_offset, t."window", t.timestamp, t.symbol, s.timestamp AS stats_timestamp,
    {{price_zscore}} AS zscore_price
FROM (SELECT * FROM {{live_ticks}}, {{window_sizes}} WHERE timestamp IS NOT NULL) t
ASOF JOIN {{current_stats}} s ON s.symbol = t.symbol AND s."window" = t."window" AND t.timestamp >= s.timestamp
