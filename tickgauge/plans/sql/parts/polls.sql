-- Each poll once; quote is its body if that is one JSON object with a symbol and a price.
SELECT DISTINCT poll_id, poller_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, http_status,
    CASE WHEN list_has_all(json_keys(CASE WHEN json_valid(body) THEN body END), ['symbol', 'price'])
        THEN body
    END AS quote
FROM ticker_responses
