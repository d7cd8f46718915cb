-- Per key and UTC hour: first and last price by (ts, seq) and (last - first) / |first|.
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
g AS (
    SELECT key, window_start, count(*) AS sample_count,
           arg_min(price, {'t': ts, 's': seq}) AS open_price, arg_max(price, {'t': ts, 's': seq}) AS close_price
    FROM w GROUP BY key, window_start
)
SELECT key, window_start, sample_count, open_price, close_price,
       CASE WHEN open_price <> 0 THEN (close_price - open_price)::DOUBLE / abs(open_price::DOUBLE) END AS change_ratio
FROM g
