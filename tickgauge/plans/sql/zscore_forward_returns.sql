WITH ticks AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, timestamp) AS opened FROM {{usable_ticks}}),
baselines AS (
    SELECT symbol, opened + INTERVAL 15 MINUTE AS opened, avg(price) AS avg_price, stddev_samp(price) AS std_price
    FROM ticks
    GROUP BY ALL
    HAVING min(price) < max(price)
), scored AS (
    SELECT symbol, price, timestamp + INTERVAL 300 SECOND AS due,
        least(3, greatest(-3, trunc(round({{price_zscore}}, 6))))::INTEGER AS bucket
    FROM ticks JOIN baselines USING (symbol, opened)
), outcomes AS (SELECT symbol, timestamp, arg_min(price, tick_id) AS outcome FROM ticks GROUP BY ALL)
SELECT bucket, count(*) AS ticks, avg(ln(outcome / price)) AS mean_return, avg((outcome > price)::INTEGER) AS up_share
FROM scored s ASOF JOIN outcomes o ON s.symbol = o.symbol AND s.due <= o.timestamp
WHERE o.timestamp <= s.due + INTERVAL 60 SECOND
GROUP BY ALL
