-- Per key and hour, the measures as aligned lists in seq order.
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
w AS (SELECT *, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS window_start FROM counted)
SELECT key, window_start, list(seq ORDER BY seq) AS seqs,
       list(price ORDER BY seq) AS price_values, list(volume ORDER BY seq) AS volume_values,
       list(volume_quote ORDER BY seq) AS volume_quote_values
FROM w
GROUP BY key, window_start
