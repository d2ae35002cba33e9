WITH verdicts AS (
    SELECT tick_id, last(is_bad ORDER BY reviewed_at, review_id) AS is_bad
    FROM tick_reviews WHERE is_bad IS NOT NULL GROUP BY ALL
), letters AS (
    SELECT string_agg(chr(code::INT + 65248) || chr(code::INT), '' ORDER BY code) AS any_form,
        string_agg(repeat(upper(chr(code::INT)), 2), '' ORDER BY code) AS plain_form
    FROM range(33, 127) AS codes(code)
), screened AS (
    SELECT tick_id, nullif(trim(translate(symbol, any_form, plain_form), ' '), '') AS clean_symbol, price, event_time,
        CASE
            WHEN clean_symbol IS NULL THEN 'no_symbol'
            WHEN event_time IS NULL THEN 'no_time'
            WHEN NOT coalesce(isfinite(price) AND price > 0, false) THEN 'bad_price'
            WHEN bool_or(is_bad) OVER (PARTITION BY clean_symbol, event_time, price) THEN 'judged_bad'
        END AS defect
    FROM tick_history LEFT JOIN verdicts USING (tick_id), letters
)
SELECT tick_id, clean_symbol, price, event_time,
    coalesce(defect, CASE
        WHEN tick_id = first(tick_id) OVER instant THEN 'kept'
        WHEN price = first(price) OVER instant THEN 'repeat'
        ELSE 'conflict'
    END) AS outcome,
    CASE WHEN defect IS NULL THEN first(tick_id) OVER instant END AS kept_tick_id
FROM screened
WINDOW instant AS (PARTITION BY clean_symbol, event_time, defect ORDER BY tick_id)
