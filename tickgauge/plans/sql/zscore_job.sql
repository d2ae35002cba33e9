SELECT * FROM {{instant_scores}}
WHERE timestamp + INTERVAL 10 SECOND <= least(
    (SELECT max(timestamp) FROM {{live_ticks}} WHERE symbol IS NOT NULL),
    (SELECT max(timestamp) FROM {{packed_stats}})
)
