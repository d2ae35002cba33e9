WITH marked AS (
    SELECT *, coalesce(
        price <> lag(price) OVER series OR timestamp > lag(timestamp) OVER series + INTERVAL 60 SECOND, true
    ) AS starts
    FROM {{usable_ticks}}
    WINDOW series AS (PARTITION BY symbol ORDER BY timestamp, tick_id)
)
SELECT min(tick_id) FILTER (starts) AS first_tick_id, symbol, price, min(timestamp) AS start_time,
    max(timestamp) AS end_time, count(*) AS ticks
FROM (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY symbol ORDER BY timestamp, tick_id) AS run FROM marked)
GROUP BY symbol, price, run
HAVING ticks >= 5 AND end_time >= start_time + INTERVAL 60 SECOND
