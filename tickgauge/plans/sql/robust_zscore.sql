WITH centred AS (
    SELECT *, median(price) OVER (PARTITION BY symbol, window_end) AS median_price
    FROM (
        SELECT *, time_bucket(INTERVAL 15 MINUTE, timestamp) + INTERVAL 15 MINUTE AS window_end
        FROM {{usable_ticks}}
    )
)
SELECT tick_id, symbol, window_end, median_price, mad,
    CASE WHEN mad > 0 THEN 0.6745 * (price - median_price) / mad ELSE 0.0 END AS robust_z
FROM (SELECT *, median(abs(price - median_price)) OVER (PARTITION BY symbol, window_end) AS mad FROM centred)
