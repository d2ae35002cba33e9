SELECT symbol, "window", timestamp, avg_price, std_price, price_count
FROM {{live_windows}}
QUALIFY timestamp = max(timestamp) OVER (PARTITION BY symbol, "window")
