WITH keyed AS (SELECT topic, msg_partition, msg_key, count(*) AS size FROM {{messages}} GROUP BY ALL)
SELECT topic, msg_partition, sum(size)::BIGINT AS messages, count(*) AS keys,
    first(msg_key ORDER BY size DESC, msg_key NULLS FIRST) AS top_key, max(size) / sum(size) AS top_key_share,
    sum(size) / sum(sum(size)) OVER (PARTITION BY topic) AS share
FROM keyed
GROUP BY topic, msg_partition
