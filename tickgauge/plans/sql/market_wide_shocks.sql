WITH scores AS (
    SELECT timestamp, round((log_return - avg(log_return) OVER own) / stddev_samp(log_return) OVER own, 6) AS score
    FROM {{returns}}
    WINDOW own AS (PARTITION BY symbol)
    QUALIFY count(*) OVER own >= 30 AND min(log_return) OVER own < max(log_return) OVER own
)
SELECT timestamp, count(*) AS symbols, count(*) FILTER (score >= 2) AS up_symbols,
    count(*) FILTER (score <= -2) AS down_symbols,
    greatest(up_symbols, down_symbols) >= greatest(3, symbols / 4) AS is_shock
FROM scores
GROUP BY timestamp
