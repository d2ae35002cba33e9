WITH ticks AS (
    SELECT *, row_number() OVER series AS place, max(price) OVER series AS peak_price
    FROM {{usable_ticks}}
    WINDOW series AS (PARTITION BY symbol ORDER BY timestamp, tick_id)
), troughs AS (
    SELECT *, 1 - price / peak_price AS drawdown FROM ticks
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, place) = 1
)
SELECT symbol, drawdown,
    min(t.timestamp) FILTER (t.price = low.peak_price AND t.place <= low.place) AS peak_time, low.peak_price,
    low.timestamp AS trough_time, low.price AS trough_price,
    min(t.timestamp) FILTER (t.price >= low.peak_price AND t.place > low.place) AS recovered_at
FROM troughs low JOIN ticks t USING (symbol)
GROUP BY ALL
