SELECT mark AS timestamp, symbol, tick_id, price, epoch(mark - t.timestamp) AS age_seconds
FROM (
    SELECT *, time_bucket(INTERVAL 30 SECOND, timestamp) + to_seconds(30 * step) AS mark
    FROM {{usable_ticks}}, generate_series(0, 10) AS steps(step)
) t
WHERE mark BETWEEN t.timestamp AND t.timestamp + INTERVAL 300 SECOND
QUALIFY row_number() OVER (PARTITION BY symbol, mark ORDER BY t.timestamp DESC, tick_id DESC) = 1
