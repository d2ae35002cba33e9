WITH ticks AS (
    SELECT symbol, price, date_trunc('minute', timestamp) + to_minutes(age) AS timestamp, age
    FROM {{usable_ticks}}, generate_series(1, 30) AS ages(age)
), averages AS (
    SELECT symbol, timestamp, avg(price) FILTER (age <= 5) AS fast_avg, avg(price) AS slow_avg
    FROM ticks
    GROUP BY ALL
    HAVING min(age) = 1
)
SELECT symbol, timestamp, CASE WHEN fast_avg > slow_avg THEN 'up' ELSE 'down' END AS direction, fast_avg, slow_avg
FROM averages
WHERE abs(fast_avg - slow_avg) > 1e-9 * slow_avg
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY timestamp)
