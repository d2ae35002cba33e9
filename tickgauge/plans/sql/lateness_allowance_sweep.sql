WITH marked AS (
    SELECT symbol, timestamp,
        max(timestamp) OVER (ORDER BY epoch_us(msg_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM {{live_ticks}}
    WHERE timestamp IS NOT NULL
), judged AS (
    SELECT *, time_bucket(size, timestamp) + size AS window_end,
        window_end <= high_mark - to_seconds(allowance_seconds) AS is_dropped
    FROM marked, {{window_sizes}}, (VALUES (0), (10), (30), (60), (300), (1800)) AS allowances(allowance_seconds)
)
SELECT "window", allowance_seconds, count(*) AS ticks, count(*) FILTER (is_dropped) AS dropped,
    count(DISTINCT (symbol, window_end)) FILTER (is_dropped) AS windows_hit
FROM judged
GROUP BY ALL
