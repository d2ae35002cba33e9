SELECT timestamp, symbol, "window", c.avg_price AS computed_avg, p.avg_price AS published_avg,
    CASE
        WHEN p.symbol IS NULL THEN 'unpublished'
        WHEN c.symbol IS NULL THEN 'unexpected'
        WHEN isfinite(c.avg_price) AND isfinite(p.avg_price)
            AND abs(c.avg_price - p.avg_price) <= 0.0001 * abs(c.avg_price) THEN 'agrees'
        ELSE 'differs'
    END AS status
FROM (SELECT * FROM {{live_windows}} WHERE symbol IS NOT NULL) c
FULL JOIN {{current_stats}} p USING (timestamp, symbol, "window")
