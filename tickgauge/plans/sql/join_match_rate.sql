WITH published AS (SELECT symbol, "window", timestamp FROM {{current_stats}})
SELECT t.symbol, t."window", count(*) AS ticks, count(exact.symbol) AS exact_matches,
    count(closed.symbol) AS last_closed_matches
FROM (SELECT *, time_bucket(size, timestamp) AS opened FROM {{live_ticks}}, {{window_sizes}}) t
LEFT JOIN published exact ON exact.symbol = t.symbol AND exact."window" = t."window" AND exact.timestamp = t.timestamp
LEFT JOIN published closed ON closed.symbol = t.symbol AND closed."window" = t."window" AND closed.timestamp = t.opened
WHERE t.symbol IS NOT NULL AND t.timestamp IS NOT NULL
GROUP BY ALL
