-- Full-width characters, 65281 to 65374, lie 65248 code points above their ordinary forms.
WITH spellings AS (
    SELECT symbol, count(*) AS ticks, min(timestamp) AS first_time, max(timestamp) AS last_time,
        upper(trim(array_to_string([
            CASE WHEN unicode(letter) BETWEEN 65281 AND 65374 THEN chr(unicode(letter) - 65248) ELSE letter END
            FOR letter IN string_split(symbol, '')
        ], ''))) AS plain
    FROM {{archived_ticks}}
    WHERE symbol IS NOT NULL
    GROUP BY symbol
)
SELECT symbol, first(symbol) OVER (PARTITION BY plain ORDER BY ticks DESC, symbol) AS usual_symbol, ticks,
    ticks / sum(ticks) OVER (PARTITION BY plain) AS share, first_time, last_time
FROM spellings
QUALIFY symbol <> usual_symbol
