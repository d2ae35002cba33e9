-- Every tick message, decoded.
SELECT *,
    CASE WHEN regexp_full_match(payload ->> 'price', '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)\s*')
        THEN try_cast(payload ->> 'price' AS DOUBLE)
    END AS price
FROM {{stamped_messages}}
WHERE topic = 'tick_messages'
