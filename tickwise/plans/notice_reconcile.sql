-- Alerts that the samples call for and notices that were published, counted by what they are about.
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
),
alerts AS (
SELECT seq, key, ts, 'price' AS metric, price AS value, (s_price / n)::DOUBLE AS baseline FROM j
WHERE price * n > 3 * s_price
UNION ALL
SELECT seq, key, ts, 'volume', volume, (s_volume / n)::DOUBLE FROM j WHERE volume * n > 3 * s_volume
UNION ALL
SELECT seq, key, ts, 'volumeQuote', volume_quote, (s_volume_quote / n)::DOUBLE FROM j
WHERE volume_quote * n > 3 * s_volume_quote
),
rows AS (
    SELECT key, ts, CASE lower(replace(metric, '_', '')) WHEN 'price' THEN 'price' WHEN 'volume' THEN 'volume' WHEN 'volumequote' THEN 'volumeQuote' ELSE metric END AS measure, value, 1 AS a, 0 AS n FROM alerts
    UNION ALL
    SELECT key, ts, CASE lower(replace(metric, '_', '')) WHEN 'price' THEN 'price' WHEN 'volume' THEN 'volume' WHEN 'volumequote' THEN 'volumeQuote' ELSE metric END, value, 0, 1 FROM (SELECT DISTINCT * FROM spike_notices)
)
SELECT key, ts, measure, value, sum(a)::BIGINT AS alerts, sum(n)::BIGINT AS notices,
       CASE WHEN sum(n) = 0 THEN 'missed' WHEN sum(a) = 0 THEN 'unfounded' ELSE 'delivered' END AS status
FROM rows GROUP BY key, ts, measure, value
