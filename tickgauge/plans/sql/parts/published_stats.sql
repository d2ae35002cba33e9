-- The statistics entries with a symbol, a time and a known label.
SELECT * EXCLUDE (zscore_price)
FROM {{entries}} JOIN {{window_sizes}} USING ("window")
WHERE topic = 'stats_messages' AND symbol IS NOT NULL AND timestamp IS NOT NULL
