SELECT topic, msg_partition, lag(msg_offset) OVER log + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - lag(msg_offset) OVER log - 1 AS lost, lag(msg_time) OVER log AS time_before, msg_time AS time_after
FROM {{messages}}
WINDOW log AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY lost > 0
