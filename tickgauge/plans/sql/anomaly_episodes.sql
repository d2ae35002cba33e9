WITH sided AS (
    SELECT *, CASE WHEN zscore_price >= 2 THEN 'high' WHEN zscore_price <= -2 THEN 'low' END AS side
    FROM {{current_scores}}
), marked AS (
    SELECT *, coalesce(
        side <> lag(side) OVER series OR event_time > lag(event_time) OVER series + INTERVAL 60 SECOND, true
    ) AS starts
    FROM sided
    WINDOW series AS (PARTITION BY symbol, "window" ORDER BY event_time)
)
SELECT symbol, "window", min(event_time) AS start_time, max(event_time) AS end_time, side, count(*) AS scores,
    first(zscore_price ORDER BY abs(zscore_price) DESC, event_time) AS peak_z,
    first(event_time ORDER BY abs(zscore_price) DESC, event_time) AS peak_time
FROM (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY symbol, "window" ORDER BY event_time) AS episode FROM marked)
WHERE side IS NOT NULL
GROUP BY symbol, "window", side, episode
