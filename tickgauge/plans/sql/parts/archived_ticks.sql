SELECT tick_id, symbol, price, make_timestamp(epoch_us(event_time)) AS timestamp FROM tick_history
