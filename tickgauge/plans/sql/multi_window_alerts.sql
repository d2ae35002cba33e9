SELECT event_time, symbol,
    count(*) FILTER (zscore_price >= 3)::INTEGER AS high_windows,
    count(*) FILTER (zscore_price <= -3)::INTEGER AS low_windows,
    max(zscore_price) FILTER ("window" = '30s') AS z_30s,
    max(zscore_price) FILTER ("window" = '1m') AS z_1m,
    max(zscore_price) FILTER ("window" = '5m') AS z_5m,
    max(zscore_price) FILTER ("window" = '15m') AS z_15m,
    max(zscore_price) FILTER ("window" = '30m') AS z_30m,
    max(zscore_price) FILTER ("window" = '1h') AS z_1h
FROM {{current_scores}} JOIN {{window_sizes}} USING ("window")
GROUP BY ALL
HAVING high_windows >= 2 OR low_windows >= 2
