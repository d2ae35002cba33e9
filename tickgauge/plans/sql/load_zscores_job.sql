SELECT timestamp, symbol, "window", zscore_price FROM {{live_scores}}
