-- The six window labels and their lengths.
SELECT "window", to_seconds(seconds) AS size
FROM (VALUES ('30s', 30), ('1m', 60), ('5m', 300), ('15m', 900), ('30m', 1800), ('1h', 3600))
    AS sizes("window", seconds)
