SELECT * FROM (
    SELECT time_bucket(INTERVAL 30 SECOND, timestamp) + to_seconds(30 * step) AS timestamp, symbol,
        avg(price) AS avg_price, {{price_deviation}} AS std_price, count(price) AS price_count
    FROM {{live_ticks}}, generate_series(1, 10) AS steps(step)
    GROUP BY ALL
)
WHERE timestamp <= {{live_limit}}
