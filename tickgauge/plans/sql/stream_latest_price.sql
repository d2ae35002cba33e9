SELECT *, {{price_zscore}} AS zscore_price
FROM (
    SELECT symbol, max(t.timestamp) AS timestamp,
        last(t.price ORDER BY t.timestamp, msg_time, msg_partition, msg_offset) AS price,
        count(*) AS ticks, avg(t.price) AS avg_price, {{price_deviation}} AS std_price
    FROM {{live_ticks}} t
    WHERE symbol IS NOT NULL AND t.timestamp IS NOT NULL AND isfinite(t.price) AND t.price > 0
    GROUP BY symbol
)
