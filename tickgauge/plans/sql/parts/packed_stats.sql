-- The elements of packed statistics messages with a symbol and a time, whatever their label.
SELECT * EXCLUDE (zscore_price) FROM {{entries}}
WHERE topic = 'stats_messages' AND layout = 'packed' AND symbol IS NOT NULL AND timestamp IS NOT NULL
