SELECT msg_partition, msg_offset, symbol, price, timestamp FROM {{live_ticks}}
