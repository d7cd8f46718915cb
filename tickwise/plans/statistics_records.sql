-- Hourly statistics with epoch-millisecond bounds and one summary struct per measure.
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
SELECT key, key_market AS market, key_instrument AS instrument,
       epoch_ms(window_start) AS start, epoch_ms(window_start) + 3600000 AS "end",
       {'count': count(*), 'min': min(price), 'max': max(price), 'mean': avg(price)::DOUBLE,
         'stddev': CASE WHEN min(price) = max(price) THEN 0.0 ELSE stddev_pop(price::DOUBLE) END} AS price_stats,
       {'count': count(*), 'min': min(volume), 'max': max(volume), 'mean': avg(volume)::DOUBLE,
         'stddev': CASE WHEN min(volume) = max(volume) THEN 0.0 ELSE stddev_pop(volume::DOUBLE) END} AS volume_stats,
       {'count': count(*), 'min': min(volume_quote), 'max': max(volume_quote), 'mean': avg(volume_quote)::DOUBLE,
         'stddev': CASE WHEN min(volume_quote) = max(volume_quote) THEN 0.0 ELSE stddev_pop(volume_quote::DOUBLE) END} AS volume_quote_stats
FROM w
GROUP BY key, key_market, key_instrument, window_start
