WITH hours AS (
    SELECT date_trunc('hour', timestamp) AS hour_start, symbol,
        first(price ORDER BY timestamp, tick_id) AS open_price, last(price ORDER BY timestamp, tick_id) AS close_price
    FROM {{usable_ticks}}
    GROUP BY ALL
)
SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY abs(move) DESC, symbol)::INTEGER AS rank,
    symbol, open_price, close_price, move
FROM (SELECT *, close_price / open_price - 1 AS move FROM hours)
QUALIFY rank <= 10
