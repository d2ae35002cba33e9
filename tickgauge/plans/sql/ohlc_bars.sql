SELECT time_bucket(size, t.timestamp) + size AS timestamp, symbol, "window",
    first(price ORDER BY t.timestamp, tick_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY t.timestamp, tick_id) AS close_price, count(*) AS ticks
FROM {{usable_ticks}} t, {{window_sizes}}
GROUP BY ALL
