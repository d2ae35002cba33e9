WITH RECURSIVE linked AS (
    SELECT symbol, peer FROM {{correlations}} WHERE round(correlation, 9) >= 0.6
), reached(symbol, member) AS (
    SELECT DISTINCT symbol, symbol FROM {{usable_ticks}}
    UNION
    SELECT reached.symbol, linked.peer FROM reached JOIN linked ON linked.symbol = reached.member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
    (SELECT count(*) FROM linked WHERE linked.symbol = reached.symbol) AS links
FROM reached
GROUP BY symbol
