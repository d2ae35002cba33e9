SELECT timestamp, symbol, "window", avg_price, std_price
FROM {{live_windows}}
WHERE timestamp <= {{live_limit}}
