SELECT CASE grouping("window", symbol) WHEN 0 THEN 'symbol' WHEN 1 THEN 'window' ELSE 'all' END AS level,
    "window", symbol, count(*) AS scores, avg(zscore_price) AS mean_z,
    coalesce(stddev_samp(zscore_price), 0.0) AS std_z,
    avg((zscore_price = 0)::INTEGER) AS zero_share,
    avg((abs(zscore_price) >= 2)::INTEGER) AS beyond_2_share,
    avg((abs(zscore_price) >= 3)::INTEGER) AS beyond_3_share
FROM {{current_scores}}
GROUP BY ROLLUP ("window", symbol)
