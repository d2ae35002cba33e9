WITH used AS (
    SELECT * FROM {{live_ticks}} WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(price) AND price > 0
)
SELECT t.msg_partition, t.msg_offset, t.symbol, t.timestamp, t.price,
    min(epoch_us(f.timestamp) - epoch_us(t.timestamp)) FILTER (f.price > t.price) / 1e6 AS higher_seconds,
    min(epoch_us(f.timestamp) - epoch_us(t.timestamp)) FILTER (f.price < t.price) / 1e6 AS lower_seconds
FROM used t
LEFT JOIN used f
    ON f.symbol = t.symbol AND f.timestamp > t.timestamp AND f.timestamp <= t.timestamp + INTERVAL 60 SECOND
WHERE t.timestamp < (SELECT date_trunc('millisecond', max(timestamp)) FROM used) - INTERVAL 70 SECOND
GROUP BY ALL
