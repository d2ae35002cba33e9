WITH extremes AS (
    SELECT *, coalesce(
        event_time > lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) + INTERVAL 2 MINUTE, true
    ) AS starts
    FROM {{current_scores}} JOIN {{window_sizes}} USING ("window")
    WHERE abs(zscore_price) >= 3
)
SELECT symbol, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS scores,
    max(abs(zscore_price)) AS peak_abs_z, arg_max("window", size) AS longest_window
FROM (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY symbol ORDER BY event_time) AS incident FROM extremes)
GROUP BY symbol, incident
