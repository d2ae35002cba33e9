SELECT tick_id, symbol, baseline_ticks, avg_price, std_price, {{price_zscore}} AS zscore_price
FROM (
    SELECT *, count(*) OVER recent AS baseline_ticks, avg(price) OVER recent AS avg_price,
        CASE WHEN min(price) OVER recent < max(price) OVER recent THEN stddev_samp(price) OVER recent ELSE 0.0 END
            AS std_price
    FROM {{usable_ticks}}
    WINDOW recent AS (
        PARTITION BY symbol ORDER BY timestamp
        RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )
)
