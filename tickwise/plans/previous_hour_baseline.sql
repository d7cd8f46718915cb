-- Each counted sample with its key's exact means over the previous UTC hour.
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
b AS (
    SELECT key, window_start AS baseline_start, count(*) AS n,
           sum(price) AS s_price, sum(volume) AS s_volume, sum(volume_quote) AS s_volume_quote
    FROM w GROUP BY key, window_start
),
j AS (
    SELECT DISTINCT w.seq, w.key, w.ts, w.price, w.volume, w.volume_quote, b.*
    FROM w JOIN b ON w.key = b.key AND b.baseline_start = w.window_start - INTERVAL 1 HOUR
)
SELECT seq, key, ts, price, volume, volume_quote, baseline_start,
       (s_price / n)::DOUBLE AS baseline_price, (s_volume / n)::DOUBLE AS baseline_volume,
       (s_volume_quote / n)::DOUBLE AS baseline_volume_quote
FROM j
