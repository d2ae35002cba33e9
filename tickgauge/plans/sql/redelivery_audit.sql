SELECT topic, date_trunc('hour', first_time) AS hour_start, count(*) AS payloads,
    count(*) FILTER (deliveries > 1) AS redelivered, sum(deliveries - 1)::BIGINT AS extra_copies,
    max(epoch_us(last_time) - epoch_us(first_time)) / 1e6 AS longest_repeat_seconds
FROM (
    SELECT topic, count(*) AS deliveries, min(msg_time) AS first_time, max(msg_time) AS last_time
    FROM {{messages}}
    WHERE octet_length(msg_value) > 0
    GROUP BY topic, msg_value
)
GROUP BY ALL
