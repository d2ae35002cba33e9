-- The closed one-minute bars of the usable live ticks.
WITH ticks AS (
    SELECT * FROM {{live_ticks}} WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(price) AND price > 0
)
SELECT date_trunc('minute', t.timestamp) + INTERVAL 1 MINUTE AS timestamp, symbol,
    first(price ORDER BY t.timestamp, msg_time, msg_partition, msg_offset) AS open_price,
    max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY t.timestamp, msg_time, msg_partition, msg_offset) AS close_price, count(*) AS ticks
FROM ticks t
WHERE date_trunc('minute', t.timestamp) + INTERVAL 70 SECOND <= (SELECT max(timestamp) FROM ticks)
GROUP BY ALL
