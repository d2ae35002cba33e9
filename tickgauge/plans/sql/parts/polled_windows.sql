-- The statistics of the polled ticks' closed windows, for those with a symbol.
SELECT time_bucket(size, t.timestamp) + size AS timestamp, symbol, "window",
    avg(price) AS avg_price, {{price_deviation}} AS std_price
FROM {{polled_ticks}} t, {{window_sizes}}
WHERE symbol IS NOT NULL
    AND time_bucket(size, t.timestamp) + size <= (SELECT max(timestamp) FROM {{polled_ticks}}) - INTERVAL 10 SECOND
GROUP BY ALL
