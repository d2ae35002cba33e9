SELECT doc_id, make_timestamp(epoch_us(event_time)) AS event_time, symbol, window_label AS "window",
    zscore_price, loaded_at
FROM zscore_store
