-- Keys whose last counted sample is over an hour older than the newest sample of all feeds.
WITH parts AS (
    SELECT *, split_part(key, ':', 1) AS key_market,
           CASE WHEN strpos(key, ':') > 0 THEN split_part(key, ':', 2) END AS key_instrument
    FROM (SELECT * FROM tick_samples UNION ALL BY NAME SELECT * FROM index_samples)
),
counted AS (
    SELECT * FROM parts
    WHERE key IS NOT NULL AND key_market <> '' AND key_instrument <> ''
      AND price IS NOT NULL AND volume IS NOT NULL AND volume_quote IS NOT NULL
),
last AS (SELECT key, max(ts) AS last_ts FROM counted GROUP BY key),
newest AS (SELECT max(ts) AS ts FROM (SELECT * FROM tick_samples UNION ALL BY NAME SELECT * FROM index_samples))
SELECT key, last_ts, (epoch_us(newest.ts) - epoch_us(last_ts)) / 1e6 AS silent_seconds
FROM last, newest
WHERE last_ts < newest.ts - INTERVAL 1 HOUR
