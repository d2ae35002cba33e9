SELECT time_bucket(size, timestamp) + size AS timestamp, symbol, "window",
    avg(price) AS avg_price, {{price_deviation}} AS std_price, count(price) AS price_count,
    CASE WHEN bool_and(is_new) THEN 'inserted' ELSE 'updated' END AS change
FROM (
    SELECT symbol, price, timestamp, false AS is_new FROM {{archived_ticks}}
    UNION ALL SELECT symbol, price, timestamp, true FROM {{live_ticks}}
), {{window_sizes}}
WHERE timestamp IS NOT NULL
GROUP BY 1, 2, 3
HAVING bool_or(is_new)
