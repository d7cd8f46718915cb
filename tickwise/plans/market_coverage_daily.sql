-- Per market and UTC day: distinct keys, distinct instruments, counted rows.
WITH parts AS (
    SELECT *, split_part(key, ':', 1) AS key_market,
           CASE WHEN strpos(key, ':') > 0 THEN split_part(key, ':', 2) END AS key_instrument
    FROM tick_samples
),
counted AS (
    SELECT * FROM parts
    WHERE key IS NOT NULL AND key_market <> '' AND key_instrument <> ''
      AND price IS NOT NULL AND volume IS NOT NULL AND volume_quote IS NOT NULL
)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, key_market AS market, count(DISTINCT key) AS keys,
       count(DISTINCT key_instrument) AS instruments, count(*) AS samples
FROM counted
GROUP BY day, key_market
