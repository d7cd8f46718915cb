-- Counted samples whose stored labels differ from the parts of their key.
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
SELECT DISTINCT seq, key, market, instrument, key_market, key_instrument
FROM counted
WHERE market IS DISTINCT FROM key_market OR instrument IS DISTINCT FROM key_instrument
