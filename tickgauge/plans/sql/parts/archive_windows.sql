SELECT time_bucket(size, timestamp) + size AS timestamp, symbol, "window", size,
    avg(price) AS avg_price, {{price_deviation}} AS std_price, count(price) AS price_count
FROM {{archived_ticks}}, {{window_sizes}}
WHERE timestamp IS NOT NULL
GROUP BY ALL
