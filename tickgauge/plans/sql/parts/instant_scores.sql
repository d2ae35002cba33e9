-- The scores of all ticks that fall exactly on the time of packed statistics.
SELECT timestamp, symbol,
    list({'window': "window", 'zscore_price': z} ORDER BY "window" NULLS FIRST, z NULLS FIRST) AS windows
FROM (
    SELECT timestamp, symbol, "window", {{price_zscore}} AS z
    FROM {{live_ticks}} JOIN {{packed_stats}} USING (timestamp, symbol)
)
GROUP BY ALL
