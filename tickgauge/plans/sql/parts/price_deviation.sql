-- Aggregate: the sample standard deviation of price; 0 for fewer than two or equal prices.
CASE
    WHEN count(price) < 2 THEN 0.0
    WHEN NOT bool_and(isfinite(price)) THEN 'NaN'::DOUBLE
    WHEN min(price) = max(price) THEN 0.0
    ELSE stddev_samp(price) FILTER (isfinite(price))
END
