WITH stored AS (
    SELECT event_time AS timestamp, symbol, "window", zscore_price
    FROM {{current_documents}} JOIN {{window_sizes}} USING ("window")
), arrived AS (
    SELECT * FROM {{live_scores}}
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY timestamp, symbol, "window"
        ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC, position DESC
    ) = 1
)
SELECT timestamp, symbol, "window",
    CASE WHEN arrived.symbol IS NULL THEN stored.zscore_price ELSE arrived.zscore_price END AS zscore_price,
    CASE WHEN arrived.symbol IS NULL THEN 'kept' WHEN stored.symbol IS NULL THEN 'inserted' ELSE 'updated' END
        AS change
FROM stored FULL JOIN arrived USING (timestamp, symbol, "window")
