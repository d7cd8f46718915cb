-- Per partition and UTC hour: messages, distinct keys, null keys and the largest share of one key.
WITH r AS (SELECT DISTINCT partition, "offset", key, timestamp FROM sample_messages),
k AS (
    SELECT partition, to_timestamp((epoch_us(timestamp) // 3600000000) * 3600) AS window_start, key, count(*) AS n
    FROM r GROUP BY ALL
)
SELECT partition, window_start, sum(n)::BIGINT AS messages, count(key) AS keys,
       coalesce(sum(n) FILTER (WHERE key IS NULL), 0)::BIGINT AS null_keys,
       coalesce(max(n) FILTER (WHERE key IS NOT NULL), 0) / sum(n) AS max_key_share
FROM k
GROUP BY partition, window_start
