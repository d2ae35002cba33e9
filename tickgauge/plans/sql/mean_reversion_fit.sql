SELECT *, CASE WHEN round(slope, 9) > -1 AND round(slope, 9) < 0 THEN -ln(2) / ln(1 + slope) END AS half_life_minutes
FROM (
    SELECT symbol, count(*) AS return_count, regr_slope(log_return, ln(previous_close)) AS slope,
        regr_intercept(log_return, ln(previous_close)) AS intercept
    FROM {{returns}}
    GROUP BY symbol
    HAVING count(*) >= 30 AND min(ln(previous_close)) < max(ln(previous_close))
)
