WITH marked AS (
    SELECT symbol, timestamp,
        coalesce(timestamp > lag(timestamp) OVER series + INTERVAL 60 SECOND, true) AS starts
    FROM {{live_ticks}}
    WHERE timestamp IS NOT NULL
    WINDOW series AS (PARTITION BY symbol ORDER BY timestamp)
)
SELECT symbol, min(timestamp) AS first_time, max(timestamp) AS last_time, count(*) AS ticks
FROM (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY symbol ORDER BY timestamp) AS session FROM marked)
GROUP BY symbol, session
HAVING last_time + INTERVAL 60 SECOND <= date_trunc('millisecond', {{live_limit}})
