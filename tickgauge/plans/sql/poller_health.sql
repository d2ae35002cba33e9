SELECT poller_id, date_trunc('hour', fetched_at) AS hour_start, count(*) AS polls, count(quote) AS ticks,
    count(*) FILTER (http_status IS NULL) AS timeouts, count(*) FILTER (http_status >= 400) AS http_errors,
    max(epoch(fetched_at - previous_poll)) AS longest_wait_seconds
FROM (
    SELECT *, lag(fetched_at) OVER (PARTITION BY poller_id ORDER BY fetched_at, poll_id) AS previous_poll
    FROM {{polls}}
)
GROUP BY ALL
