WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, timestamp, price) > 1 AS is_repeat,
        count(DISTINCT CASE WHEN isfinite(price) AND price > 0 THEN price END) OVER (PARTITION BY symbol, timestamp) > 1
            AS in_conflict
    FROM {{archived_ticks}}
)
SELECT symbol, timestamp::DATE AS event_date, count(*) AS ticks, count(*) FILTER (price IS NULL) AS unpriced,
    count(*) FILTER (NOT isfinite(price) OR price <= 0) AS out_of_range,
    count(timestamp) FILTER (is_repeat) AS repeats, count(DISTINCT timestamp) FILTER (in_conflict) AS conflicts
FROM marked
GROUP BY ALL
