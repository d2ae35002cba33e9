WITH due AS (
    SELECT symbol, time_bucket(INTERVAL 30 SECOND, timestamp) + INTERVAL 30 SECOND AS window_end, count(*) AS ticks
    FROM {{live_ticks}}
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT due.*, s.timestamp IS NOT NULL AS is_published
    FROM due LEFT JOIN (SELECT DISTINCT symbol, timestamp FROM {{published_stats}} WHERE "window" = '30s') s
        ON s.symbol = due.symbol AND s.timestamp = due.window_end
), marked AS (
    SELECT *, coalesce(
        is_published <> lag(is_published) OVER series OR window_end > lag(window_end) OVER series + INTERVAL 1 HOUR,
        true
    ) AS starts
    FROM judged
    WINDOW series AS (PARTITION BY symbol ORDER BY window_end)
)
SELECT symbol, min(window_end) - INTERVAL 30 SECOND AS start_time, max(window_end) AS end_time,
    count(*) AS windows, sum(ticks)::BIGINT AS ticks
FROM (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY symbol ORDER BY window_end) AS run FROM marked)
WHERE NOT is_published
GROUP BY symbol, run
HAVING count(*) >= 3
