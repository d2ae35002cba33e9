SELECT date_trunc('hour', event_time) AS hour_start, symbol, "window", count(*) AS documents,
    count(z) AS scored, min(z) AS min_z, max(z) AS max_z, avg(abs(z)) AS mean_abs_z
FROM (SELECT *, CASE WHEN isfinite(zscore_price) THEN zscore_price END AS z FROM {{documents}})
WHERE event_time < (SELECT date_trunc('hour', max(event_time)) - INTERVAL 1 HOUR FROM {{documents}})
GROUP BY ALL
