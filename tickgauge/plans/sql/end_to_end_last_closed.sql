WITH published AS {{polled_windows}}
SELECT date_trunc('millisecond', t.timestamp) AS timestamp, t.symbol, s."window", {{price_zscore}} AS zscore_price
FROM (SELECT *, time_bucket(size, timestamp) AS opened FROM {{polled_ticks}}, {{window_sizes}}) t
JOIN published s ON s.symbol = t.symbol AND s."window" = t."window" AND s.timestamp = t.opened
WHERE time_bucket(INTERVAL 30 SECOND, t.timestamp) + INTERVAL 30 SECOND <= least(
    (SELECT max(timestamp) FROM published),
    (SELECT max(timestamp) FROM {{polled_ticks}} WHERE symbol IS NOT NULL)
) - INTERVAL 10 SECOND
