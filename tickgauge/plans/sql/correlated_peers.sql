SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer)::INTEGER AS rank,
    peer, correlation, common_minutes
FROM {{correlations}}
QUALIFY rank <= 3
