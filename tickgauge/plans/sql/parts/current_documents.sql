-- The last-loaded document of each time, symbol and label.
SELECT event_time, symbol, "window", zscore_price FROM {{documents}}
WHERE event_time IS NOT NULL AND symbol IS NOT NULL AND "window" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_time, symbol, "window" ORDER BY loaded_at DESC, doc_id DESC) = 1
