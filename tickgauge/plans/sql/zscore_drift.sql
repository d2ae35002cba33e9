WITH scores AS (
    SELECT "window", date_trunc('hour', event_time) AS hour_start, greatest(least(floor(zscore_price), 4), -5) AS bucket
    FROM {{current_scores}}
), hourly AS (
    SELECT "window", hour_start, bucket, count(*) AS scores,
        count(*) / sum(count(*)) OVER (PARTITION BY "window", hour_start) AS share
    FROM scores GROUP BY "window", hour_start, bucket
), usual AS (
    SELECT "window", bucket, count(*) / sum(count(*)) OVER (PARTITION BY "window") AS share
    FROM scores GROUP BY "window", bucket
)
SELECT "window", hour_start, sum(scores)::BIGINT AS scores, 1 - sum(least(hourly.share, usual.share)) AS drift
FROM hourly JOIN usual USING ("window", bucket)
GROUP BY ALL
