WITH peaks AS (
    SELECT *, event_time::DATE AS event_date FROM {{current_scores}}
    QUALIFY row_number() OVER (
        PARTITION BY event_date, "window", symbol ORDER BY abs(zscore_price) DESC, event_time
    ) = 1
)
SELECT event_date, "window",
    row_number() OVER (PARTITION BY event_date, "window" ORDER BY abs(zscore_price) DESC, symbol)::INTEGER AS rank,
    symbol, event_time, zscore_price
FROM peaks
QUALIFY rank <= 10
