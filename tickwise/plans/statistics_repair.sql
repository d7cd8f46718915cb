-- Revisions cut into runs where a closed window started again, and the fullest one of each run pooled.
WITH r AS (SELECT DISTINCT * FROM stat_changelog),
p AS (SELECT *, CASE WHEN json_valid(value) THEN json_type(value) END AS vt FROM r),
t AS (
    SELECT *, CASE WHEN vt = 'OBJECT' THEN json_type(value, '$.start') END AS t_start,
              CASE WHEN vt = 'OBJECT' THEN json_type(value, '$.end') END AS t_end
    FROM p
),
revisions AS (
    SELECT partition, "offset", key, timestamp AS emitted_at,
           json_extract_string(value, '$.market') AS market,
           json_extract_string(value, '$.instrument') AS instrument,
           to_timestamp(0) + to_milliseconds(json_extract(value, '$.start')::BIGINT) AS window_start,
           to_timestamp(0) + to_milliseconds(json_extract(value, '$.end')::BIGINT) AS window_end,
           json_extract(value, '$.priceStats.count')::BIGINT AS price_count,
           json_extract(value, '$.priceStats.min')::DOUBLE AS price_min,
           json_extract(value, '$.priceStats.max')::DOUBLE AS price_max,
           json_extract(value, '$.priceStats.mean')::DOUBLE AS price_mean,
           json_extract(value, '$.priceStats.stddev')::DOUBLE AS price_stddev,
           json_extract(value, '$.volumeStats.count')::BIGINT AS volume_count,
           json_extract(value, '$.volumeStats.min')::DOUBLE AS volume_min,
           json_extract(value, '$.volumeStats.max')::DOUBLE AS volume_max,
           json_extract(value, '$.volumeStats.mean')::DOUBLE AS volume_mean,
           json_extract(value, '$.volumeStats.stddev')::DOUBLE AS volume_stddev,
           json_extract(value, '$.volumeQuoteStats.count')::BIGINT AS volume_quote_count,
           json_extract(value, '$.volumeQuoteStats.min')::DOUBLE AS volume_quote_min,
           json_extract(value, '$.volumeQuoteStats.max')::DOUBLE AS volume_quote_max,
           json_extract(value, '$.volumeQuoteStats.mean')::DOUBLE AS volume_quote_mean,
           json_extract(value, '$.volumeQuoteStats.stddev')::DOUBLE AS volume_quote_stddev
    FROM t
    WHERE key IS NOT NULL AND vt = 'OBJECT'
      AND t_start IN ('UBIGINT', 'BIGINT') AND t_end IN ('UBIGINT', 'BIGINT')
),
cut AS (
    SELECT *, coalesce(emitted_at >= window_end AND price_count < lag(price_count) OVER w, false)::INT AS opens
    FROM revisions WHERE price_count IS NOT NULL
    WINDOW w AS (PARTITION BY key, window_start ORDER BY emitted_at, partition, "offset")
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY key, window_start ORDER BY emitted_at, partition, "offset") AS run FROM cut
),
g AS (
    SELECT * FROM numbered
    QUALIFY row_number() OVER (PARTITION BY key, window_start, run
                               ORDER BY price_count DESC, emitted_at DESC, partition DESC, "offset" DESC) = 1
),
c AS (SELECT key, window_start, sum(price_count * price_mean) FILTER (price_count > 0 AND price_mean IS NOT NULL AND price_stddev IS NOT NULL) / sum(price_count) FILTER (price_count > 0 AND price_mean IS NOT NULL AND price_stddev IS NOT NULL) AS mean_price, sum(volume_count * volume_mean) FILTER (volume_count > 0 AND volume_mean IS NOT NULL AND volume_stddev IS NOT NULL) / sum(volume_count) FILTER (volume_count > 0 AND volume_mean IS NOT NULL AND volume_stddev IS NOT NULL) AS mean_volume, sum(volume_quote_count * volume_quote_mean) FILTER (volume_quote_count > 0 AND volume_quote_mean IS NOT NULL AND volume_quote_stddev IS NOT NULL) / sum(volume_quote_count) FILTER (volume_quote_count > 0 AND volume_quote_mean IS NOT NULL AND volume_quote_stddev IS NOT NULL) AS mean_volume_quote FROM g GROUP BY key, window_start)
SELECT g.key, g.window_start, count(*) AS runs,
       sum(g.price_count) FILTER (g.price_count > 0 AND g.price_mean IS NOT NULL AND g.price_stddev IS NOT NULL)::BIGINT AS price_count,
       min(g.price_min) FILTER (g.price_count > 0 AND g.price_mean IS NOT NULL AND g.price_stddev IS NOT NULL) AS price_min, max(g.price_max) FILTER (g.price_count > 0 AND g.price_mean IS NOT NULL AND g.price_stddev IS NOT NULL) AS price_max, any_value(c.mean_price) AS price_mean,
       sqrt(sum(g.price_count * (g.price_stddev * g.price_stddev + (g.price_mean - c.mean_price) ** 2)) FILTER (g.price_count > 0 AND g.price_mean IS NOT NULL AND g.price_stddev IS NOT NULL)
            / sum(g.price_count) FILTER (g.price_count > 0 AND g.price_mean IS NOT NULL AND g.price_stddev IS NOT NULL)) AS price_stddev,
       sum(g.volume_count) FILTER (g.volume_count > 0 AND g.volume_mean IS NOT NULL AND g.volume_stddev IS NOT NULL)::BIGINT AS volume_count,
       min(g.volume_min) FILTER (g.volume_count > 0 AND g.volume_mean IS NOT NULL AND g.volume_stddev IS NOT NULL) AS volume_min, max(g.volume_max) FILTER (g.volume_count > 0 AND g.volume_mean IS NOT NULL AND g.volume_stddev IS NOT NULL) AS volume_max, any_value(c.mean_volume) AS volume_mean,
       sqrt(sum(g.volume_count * (g.volume_stddev * g.volume_stddev + (g.volume_mean - c.mean_volume) ** 2)) FILTER (g.volume_count > 0 AND g.volume_mean IS NOT NULL AND g.volume_stddev IS NOT NULL)
            / sum(g.volume_count) FILTER (g.volume_count > 0 AND g.volume_mean IS NOT NULL AND g.volume_stddev IS NOT NULL)) AS volume_stddev,
       sum(g.volume_quote_count) FILTER (g.volume_quote_count > 0 AND g.volume_quote_mean IS NOT NULL AND g.volume_quote_stddev IS NOT NULL)::BIGINT AS volume_quote_count,
       min(g.volume_quote_min) FILTER (g.volume_quote_count > 0 AND g.volume_quote_mean IS NOT NULL AND g.volume_quote_stddev IS NOT NULL) AS volume_quote_min, max(g.volume_quote_max) FILTER (g.volume_quote_count > 0 AND g.volume_quote_mean IS NOT NULL AND g.volume_quote_stddev IS NOT NULL) AS volume_quote_max, any_value(c.mean_volume_quote) AS volume_quote_mean,
       sqrt(sum(g.volume_quote_count * (g.volume_quote_stddev * g.volume_quote_stddev + (g.volume_quote_mean - c.mean_volume_quote) ** 2)) FILTER (g.volume_quote_count > 0 AND g.volume_quote_mean IS NOT NULL AND g.volume_quote_stddev IS NOT NULL)
            / sum(g.volume_quote_count) FILTER (g.volume_quote_count > 0 AND g.volume_quote_mean IS NOT NULL AND g.volume_quote_stddev IS NOT NULL)) AS volume_quote_stddev
FROM g JOIN c ON g.key IS NOT DISTINCT FROM c.key AND g.window_start IS NOT DISTINCT FROM c.window_start
GROUP BY g.key, g.window_start
