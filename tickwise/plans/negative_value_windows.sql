-- Key, hour and measure whose greatest counted value is below zero.
WITH parts AS (
    SELECT *, split_part(key, ':', 1) AS key_market,
           CASE WHEN strpos(key, ':') > 0 THEN split_part(key, ':', 2) END AS key_instrument
    FROM tick_samples
),
counted AS (
    SELECT * FROM parts
    WHERE key IS NOT NULL AND key_market <> '' AND key_instrument <> ''
      AND price IS NOT NULL AND volume IS NOT NULL AND volume_quote IS NOT NULL
),
w AS (SELECT *, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS window_start FROM counted),
m AS (
    SELECT key, window_start, max(price) AS price, max(volume) AS volume, max(volume_quote) AS volume_quote
    FROM w GROUP BY key, window_start
)
SELECT key, window_start, 'price' AS metric, price AS true_max FROM m WHERE price < 0
UNION ALL SELECT key, window_start, 'volume', volume FROM m WHERE volume < 0
UNION ALL SELECT key, window_start, 'volume_quote', volume_quote FROM m WHERE volume_quote < 0
