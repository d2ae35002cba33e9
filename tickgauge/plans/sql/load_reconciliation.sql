WITH copies AS (
    SELECT timestamp, "window", sum(is_expected) AS wanted, sum(1 - is_expected) AS held
    FROM (
        SELECT timestamp, symbol, "window", zscore_price, 1 AS is_expected FROM {{live_scores}}
        UNION ALL SELECT event_time, symbol, "window", zscore_price, 0 FROM {{documents}}
    )
    GROUP BY timestamp, symbol, "window", zscore_price
)
SELECT date_trunc('hour', timestamp) AS hour_start, "window",
    sum(wanted)::BIGINT AS expected, sum(held)::BIGINT AS stored,
    sum(greatest(wanted - held, 0))::BIGINT AS missing, sum(greatest(held - wanted, 0))::BIGINT AS surplus
FROM copies
GROUP BY ALL
