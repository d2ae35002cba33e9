SELECT * FROM {{archived_ticks}}
WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(price) AND price > 0
