WITH spreads AS (
    SELECT c.symbol, timestamp, l.symbol AS lead_symbol, ln(c.close_price / l.close_price) AS spread
    FROM {{closes}} c JOIN {{closes}} l USING (timestamp)
    WHERE c.symbol <> l.symbol
        AND l.symbol = (SELECT symbol FROM {{usable_ticks}} GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1)
)
SELECT *,
    CASE
        WHEN count(*) OVER recent < 10 THEN NULL
        WHEN stddev_samp(spread) OVER recent <= 1e-9 THEN 0.0
        ELSE (spread - avg(spread) OVER recent) / stddev_samp(spread) OVER recent
    END AS spread_z
FROM spreads
WINDOW recent AS (
    PARTITION BY symbol ORDER BY timestamp RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
)
