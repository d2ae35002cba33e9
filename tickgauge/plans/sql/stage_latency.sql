SELECT topic, date_trunc('hour', msg_time) AS hour_start, count(*) AS messages, count(*) FILTER (delay < 0) AS ahead,
    count(*) FILTER (delay > 10) AS over_10s, count(*) FILTER (delay > 60) AS over_1m,
    count(*) FILTER (delay > 600) AS over_10m, count(*) FILTER (delay > 3600) AS over_1h,
    min(delay) AS least_delay_seconds, max(delay) AS greatest_delay_seconds
FROM (SELECT *, (epoch_us(msg_time) - epoch_us(timestamp)) / 1e6 AS delay FROM {{stamped_messages}})
WHERE delay IS NOT NULL
GROUP BY ALL
