SELECT msg_partition, msg_offset,
    CASE
        WHEN payload IS NULL THEN 'malformed'
        WHEN coalesce(replace(symbol, ' ', ''), '') = '' THEN 'no_symbol'
        WHEN timestamp IS NULL THEN 'bad_timestamp'
        WHEN price IS NULL THEN 'bad_price'
        WHEN NOT isfinite(price) OR price <= 0 THEN 'price_out_of_range'
    END AS reason,
    octet_length(msg_value)::INTEGER AS payload_bytes
FROM {{live_ticks}}
WHERE reason IS NOT NULL
