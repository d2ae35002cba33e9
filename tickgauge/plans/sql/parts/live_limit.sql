-- Windows that end by this time are closed.
SELECT max(timestamp) - INTERVAL 10 SECOND FROM {{live_ticks}}
