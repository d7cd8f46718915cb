-- Labels of the counted row with the largest seq per key and UTC hour.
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
l AS (
    SELECT key, window_start, max(seq) AS last_seq,
           arg_max({'market': market, 'instrument': instrument}, seq) AS labels
    FROM w
    GROUP BY key, window_start
)
SELECT key, window_start, last_seq, labels.market AS market, labels.instrument AS instrument FROM l
