SELECT msg_partition, msg_offset, position, timestamp, symbol, "window", zscore_price FROM {{live_scores}}
