SELECT tick_id, s."window", t.timestamp, t.symbol, price, {{price_zscore}} AS zscore_price
FROM (SELECT *, time_bucket(size, timestamp) AS opened FROM {{archived_ticks}}, {{window_sizes}}) t
JOIN {{archive_windows}} s ON s.symbol = t.symbol AND s."window" = t."window" AND s.timestamp = t.opened
