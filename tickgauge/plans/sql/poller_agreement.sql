WITH views AS (
    SELECT time_bucket(INTERVAL 30 SECOND, timestamp) AS pane, symbol, poller_id, avg(ln(price)) AS level
    FROM {{polled_ticks}}
    WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0
    GROUP BY ALL
), gaps AS (
    SELECT own.poller_id, own.level - avg(other.level) AS gap
    FROM views own JOIN views other USING (pane, symbol)
    WHERE own.poller_id <> other.poller_id
    GROUP BY pane, symbol, own.poller_id, own.level
)
SELECT poller_id, count(*) AS comparisons, avg(gap) AS mean_gap, max(abs(gap)) AS widest_gap,
    avg((abs(gap) > 0.005)::DOUBLE) AS far_share
FROM gaps
GROUP BY ALL
