-- Hours with no counted row between a key's first and last counted hour.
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
present AS (SELECT DISTINCT key, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS h FROM counted),
spans AS (SELECT key, min(h) AS lo, max(h) AS hi FROM present GROUP BY key),
hours AS (SELECT key, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h FROM spans)
SELECT key, h AS gap_start FROM hours
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.key = hours.key AND p.h = hours.h)
