SELECT timestamp, symbol, t.msg_partition, t.msg_offset, price, "window", avg_price, std_price,
    s.msg_partition AS stats_partition, s.msg_offset AS stats_offset, position, {{price_zscore}} AS zscore_price
FROM {{live_ticks}} t JOIN {{published_stats}} s USING (timestamp, symbol)
