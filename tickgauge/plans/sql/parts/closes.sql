-- Each symbol's last price per minute; timestamp is the minute's end.
SELECT symbol, date_trunc('minute', t.timestamp) + INTERVAL 1 MINUTE AS timestamp,
    last(price ORDER BY t.timestamp, tick_id) AS close_price
FROM {{usable_ticks}} t
GROUP BY ALL
