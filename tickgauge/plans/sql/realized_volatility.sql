SELECT symbol, date_trunc('hour', timestamp - INTERVAL 1 MINUTE) AS hour_start, count(*) AS return_count,
    sqrt(sum(log_return ** 2)) AS volatility, max(abs(log_return)) AS max_abs_return
FROM {{returns}}
GROUP BY ALL
