WITH published AS {{polled_windows}}
SELECT timestamp, symbol, "window", {{price_zscore}} AS zscore_price
FROM {{polled_ticks}} JOIN published USING (timestamp, symbol)
WHERE timestamp <= (SELECT max(timestamp) FROM published) - INTERVAL 10 SECOND
