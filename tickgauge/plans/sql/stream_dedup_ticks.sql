SELECT DISTINCT symbol, timestamp, price FROM {{live_ticks}} WHERE timestamp IS NOT NULL
