-- Latest price and volume of each key and hour, weighted together over a product's markets.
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
latest AS (
    SELECT *, substr(key, strpos(key, ':') + 1) AS product FROM w
    QUALIFY row_number() OVER (PARTITION BY key, window_start ORDER BY ts DESC, seq DESC) = 1
),
part AS (
    SELECT *, row_number() OVER (PARTITION BY product, window_start ORDER BY volume DESC, key_market) AS place
    FROM latest WHERE price > 0 AND volume > 0
)
SELECT product, window_start, count(*) AS markets, sum(volume::DOUBLE) AS total_volume,
       sum(price::DOUBLE * volume::DOUBLE) / sum(volume::DOUBLE) AS reference_price,
       max(key_market) FILTER (place = 1) AS lead_market,
       max(volume::DOUBLE) / sum(volume::DOUBLE) AS lead_share
FROM part GROUP BY product, window_start
