SELECT symbol, timestamp, CASE WHEN close_price > avg_price THEN 'up' ELSE 'down' END AS direction,
    close_price, avg_price, std_price
FROM (
    SELECT *, avg(close_price) OVER band AS avg_price, stddev_samp(close_price) OVER band AS std_price
    FROM {{closes}}
    WINDOW band AS (PARTITION BY symbol ORDER BY timestamp ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER band = 20 AND min(close_price) OVER band < max(close_price) OVER band
)
WHERE abs(round((close_price - avg_price) / std_price, 6)) > 2
