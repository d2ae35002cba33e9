-- The last arrival among the entries of each published window.
SELECT * FROM {{published_stats}}
QUALIFY row_number() OVER (
    PARTITION BY timestamp, symbol, "window"
    ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC, position DESC
) = 1
