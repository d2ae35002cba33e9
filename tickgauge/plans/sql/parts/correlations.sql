SELECT a.symbol, b.symbol AS peer, corr(a.log_return, b.log_return) AS correlation, count(*) AS common_minutes
FROM {{returns}} a JOIN {{returns}} b ON a.timestamp = b.timestamp AND a.symbol <> b.symbol
GROUP BY ALL
HAVING count(*) >= 30 AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
