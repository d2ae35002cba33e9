WITH peaks AS (
    SELECT symbol, "window", timestamp, max(abs(zscore_price)) AS abs_z
    FROM {{live_scores}}
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(zscore_price)
    GROUP BY ALL
), states AS (
    SELECT *, coalesce(
        max(timestamp) FILTER (abs_z >= 3) OVER series
            > coalesce(max(timestamp) FILTER (abs_z < 1) OVER series, '-infinity'),
        false
    ) AS alerted
    FROM peaks
    WINDOW series AS (PARTITION BY symbol, "window" ORDER BY timestamp)
)
SELECT symbol, "window", timestamp, CASE WHEN alerted THEN 'raise' ELSE 'clear' END AS action, abs_z
FROM states
QUALIFY alerted <> lag(alerted, 1, false) OVER (PARTITION BY symbol, "window" ORDER BY timestamp)
