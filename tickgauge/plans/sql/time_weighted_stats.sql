WITH standing AS (
    SELECT *, least(
        lead(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp, tick_id), timestamp + INTERVAL 60 SECOND
    ) AS until
    FROM {{usable_ticks}}
), pieces AS (
    SELECT symbol, price, time_bucket(INTERVAL 5 MINUTE, timestamp) + to_minutes(5 * step) AS window_end,
        epoch_us(least(until, window_end)) - epoch_us(greatest(timestamp, window_end - INTERVAL 5 MINUTE)) AS stood
    FROM standing, generate_series(1, 2) AS steps(step)
), centred AS (
    SELECT *, sum(price * stood) OVER w / sum(stood) OVER w AS mean
    FROM pieces
    WHERE stood > 0
    WINDOW w AS (PARTITION BY symbol, window_end)
)
SELECT window_end AS timestamp, symbol, sum(stood) / 1e6 AS covered_seconds, min(mean) AS avg_price,
    CASE WHEN min(price) = max(price) THEN 0.0 ELSE sqrt(sum(stood * (price - mean) ** 2) / sum(stood)) END
        AS std_price
FROM centred
GROUP BY 1, 2
