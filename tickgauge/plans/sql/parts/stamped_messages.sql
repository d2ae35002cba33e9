-- Messages with the two fields that every topic has.
SELECT * EXCLUDE (stamp), payload ->> 'symbol' AS symbol,
    CASE
        WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?')
            THEN try_cast(stamp AS TIMESTAMP)
        WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN make_timestamp(epoch_us(try_cast(stamp AS TIMESTAMPTZ)))
    END AS timestamp
FROM (SELECT *, payload ->> 'timestamp' AS stamp FROM {{messages}})
