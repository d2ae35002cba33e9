-- The elements of z-score messages that carry a known label.
SELECT * EXCLUDE (avg_price, std_price)
FROM {{entries}} JOIN {{window_sizes}} USING ("window")
WHERE topic = 'zscore_messages' AND layout = 'packed'
