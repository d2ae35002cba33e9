-- The ticks that the extract stage makes of the pollers' log.
SELECT poll_id, poller_id, fetched_at AS timestamp, quote ->> 'symbol' AS symbol,
    try_cast(quote ->> 'price' AS DOUBLE) AS price
FROM {{polls}}
WHERE quote IS NOT NULL
