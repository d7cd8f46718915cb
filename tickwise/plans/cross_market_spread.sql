-- Per product and hour, the markets with the lowest and the highest mean price above 0.
WITH hourly AS (
    -- Per key and UTC hour: count, exact min and max, exact mean and population
    -- standard deviation (0 when all values are equal) of the three measures,
    -- over rows with a valid key and three non-null measures.
    WITH parts AS (
        SELECT key, ts, price, volume, volume_quote,
               split_part(key, ':', 1) AS market,
               CASE WHEN strpos(key, ':') > 0 THEN split_part(key, ':', 2) END AS instrument
        FROM tick_samples
        WHERE key IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL AND volume_quote IS NOT NULL
    ),
    counted AS (
        SELECT *, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS window_start
        FROM parts
        WHERE market <> '' AND instrument <> ''
    )
    SELECT key, market, instrument, window_start, window_start + INTERVAL 1 HOUR AS window_end,
           count(*) AS sample_count,
           min(price) AS price_min, max(price) AS price_max, avg(price)::DOUBLE AS price_mean,
           CASE WHEN min(price) = max(price) THEN 0.0 ELSE stddev_pop(price::DOUBLE) END AS price_stddev,
           min(volume) AS volume_min, max(volume) AS volume_max, avg(volume)::DOUBLE AS volume_mean,
           CASE WHEN min(volume) = max(volume) THEN 0.0 ELSE stddev_pop(volume::DOUBLE) END AS volume_stddev,
           min(volume_quote) AS volume_quote_min, max(volume_quote) AS volume_quote_max,
           avg(volume_quote)::DOUBLE AS volume_quote_mean,
           CASE WHEN min(volume_quote) = max(volume_quote) THEN 0.0
                ELSE stddev_pop(volume_quote::DOUBLE) END AS volume_quote_stddev
    FROM counted
    GROUP BY key, market, instrument, window_start
),
priced AS (SELECT *, substr(key, strpos(key, ':') + 1) AS product FROM hourly WHERE price_mean > 0),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product, window_start ORDER BY price_mean, market) AS low,
           row_number() OVER (PARTITION BY product, window_start ORDER BY price_mean DESC, market) AS high
    FROM priced
)
SELECT product, window_start, count(*) AS markets,
       max(market) FILTER (low = 1) AS low_market, min(price_mean) AS low_price,
       max(market) FILTER (high = 1) AS high_market, max(price_mean) AS high_price,
       max(price_mean) / min(price_mean) AS price_ratio
FROM ranked GROUP BY product, window_start HAVING count(*) > 1
