"""Explicit input schemas. Nothing is inferred, so schema drift in the feed cannot change a column's type."""

# Poller response log: one request to the price ticker. Rows with the same poll_id are duplicates.
RESPONSE_SCHEMA = "poll_id bigint, poller_id bigint, asked_symbol string, fetched_at timestamp, http_status int, body string"

# Message envelope for all topics. msg_time is the broker arrival time; the event time is in the JSON payload.
MESSAGE_SCHEMA = "msg_partition bigint, msg_offset bigint, msg_time timestamp, msg_key string, msg_value binary"

ARCHIVED_TICK_SCHEMA = (
    "tick_id bigint, symbol string, price double, event_time timestamp"
)

# The z-score of one tick against one window, as written by the load job.
DOCUMENT_SCHEMA = (
    "timestamp timestamp, symbol string, window string, zscore_price double"
)
DOCUMENT_FIELDS = ("timestamp", "symbol", "window", "zscore_price")

# A z-score document with load metadata. The most recently loaded row per time, symbol and label is current.
STORED_SCORE_SCHEMA = (
    "doc_id bigint, event_time timestamp, symbol string, window_label string, zscore_price double, "
    "loaded_at timestamp"
)

# A manual review verdict for an archived tick; is_bad is null while undecided.
VERDICT_SCHEMA = (
    "review_id bigint, tick_id bigint, is_bad boolean, reviewed_at timestamp"
)

# The unique key of a message, and the sort key for arrival order.
MESSAGE_ID = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("msg_time", "msg_partition", "msg_offset")
