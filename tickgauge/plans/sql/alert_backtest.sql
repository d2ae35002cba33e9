WITH labels AS (
    SELECT tick_id, last(is_bad ORDER BY reviewed_at, review_id) AS is_bad
    FROM tick_reviews WHERE is_bad IS NOT NULL GROUP BY tick_id
), placed AS (
    SELECT *, time_bucket(size, timestamp) AS opened FROM {{usable_ticks}}, {{window_sizes}}
), closed AS (
    SELECT symbol, "window", placed.opened + size AS opened, avg(price) AS avg_price, {{price_deviation}} AS std_price
    FROM placed GROUP BY ALL
), trials AS (
    SELECT "window", threshold, is_bad, round(abs({{price_zscore}}), 6) >= threshold AS is_alert
    FROM placed JOIN labels USING (tick_id) JOIN closed USING (symbol, "window", opened),
        (SELECT unnest([2, 3, 5, 10, 20])::DOUBLE AS threshold)
)
SELECT "window", threshold, count(*) AS judged, count(*) FILTER (is_bad) AS bad, count(*) FILTER (is_alert) AS alerts,
    count(*) FILTER (is_alert AND is_bad) AS caught,
    caught / nullif(alerts, 0) AS "precision", caught / nullif(bad, 0) AS recall
FROM trials
GROUP BY "window", threshold
