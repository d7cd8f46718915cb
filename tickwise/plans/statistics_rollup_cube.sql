-- Daily pooled statistics by market and instrument with all subtotals; null stands for all.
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
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY key, window_start
                                 ORDER BY emitted_at DESC, partition DESC, "offset" DESC) AS rn
    FROM revisions
),
stored AS (SELECT key, window_start, window_end, market, instrument, emitted_at, price_count, price_min, price_max, price_mean, price_stddev, volume_count, volume_min, volume_max, volume_mean, volume_stddev, volume_quote_count, volume_quote_min, volume_quote_max, volume_quote_mean, volume_quote_stddev FROM ranked WHERE rn = 1),
base AS (SELECT *, split_part(key, ':', 1) AS mk0, split_part(key, ':', 2) AS ik0, CAST(timezone('UTC', window_start) AS DATE) AS day0 FROM stored WHERE strpos(key, ':') > 0 AND split_part(key, ':', 1) <> '' AND split_part(key, ':', 2) <> ''),
expanded AS (
    SELECT * REPLACE (mk0 AS mk0), mk0 AS mk, ik0 AS ik FROM base
    UNION ALL SELECT *, mk0, NULL FROM base
    UNION ALL SELECT *, NULL, ik0 FROM base
    UNION ALL SELECT *, NULL, NULL FROM base
),
g AS (SELECT *, mk AS mk2, ik AS ik2, day0 AS day FROM expanded WHERE TRUE),
c AS (
    SELECT mk2, ik2, day,
           sum(price_count) FILTER (WHERE price_count IS NOT NULL AND price_mean IS NOT NULL AND price_stddev IS NOT NULL) AS n_price,
           sum(price_count * price_mean) FILTER (WHERE price_count IS NOT NULL AND price_mean IS NOT NULL AND price_stddev IS NOT NULL) / sum(price_count) FILTER (WHERE price_count IS NOT NULL AND price_mean IS NOT NULL AND price_stddev IS NOT NULL) AS m_price,
           sum(volume_count) FILTER (WHERE volume_count IS NOT NULL AND volume_mean IS NOT NULL AND volume_stddev IS NOT NULL) AS n_volume,
           sum(volume_count * volume_mean) FILTER (WHERE volume_count IS NOT NULL AND volume_mean IS NOT NULL AND volume_stddev IS NOT NULL) / sum(volume_count) FILTER (WHERE volume_count IS NOT NULL AND volume_mean IS NOT NULL AND volume_stddev IS NOT NULL) AS m_volume,
           sum(volume_quote_count) FILTER (WHERE volume_quote_count IS NOT NULL AND volume_quote_mean IS NOT NULL AND volume_quote_stddev IS NOT NULL) AS n_volume_quote,
           sum(volume_quote_count * volume_quote_mean) FILTER (WHERE volume_quote_count IS NOT NULL AND volume_quote_mean IS NOT NULL AND volume_quote_stddev IS NOT NULL) / sum(volume_quote_count) FILTER (WHERE volume_quote_count IS NOT NULL AND volume_quote_mean IS NOT NULL AND volume_quote_stddev IS NOT NULL) AS m_volume_quote
    FROM g GROUP BY mk2, ik2, day
)
SELECT g.mk2 AS market, g.ik2 AS instrument, g.day,
       any_value(c.n_price)::BIGINT AS price_count, min(g.price_min) FILTER (WHERE g.price_count IS NOT NULL AND g.price_mean IS NOT NULL AND g.price_stddev IS NOT NULL) AS price_min,
       max(g.price_max) FILTER (WHERE g.price_count IS NOT NULL AND g.price_mean IS NOT NULL AND g.price_stddev IS NOT NULL) AS price_max, any_value(c.m_price) AS price_mean,
       sqrt(sum(g.price_count * (g.price_stddev * g.price_stddev + (g.price_mean - c.m_price) * (g.price_mean - c.m_price)))
            FILTER (WHERE g.price_count IS NOT NULL AND g.price_mean IS NOT NULL AND g.price_stddev IS NOT NULL) / any_value(c.n_price)) AS price_stddev,
       any_value(c.n_volume)::BIGINT AS volume_count, min(g.volume_min) FILTER (WHERE g.volume_count IS NOT NULL AND g.volume_mean IS NOT NULL AND g.volume_stddev IS NOT NULL) AS volume_min,
       max(g.volume_max) FILTER (WHERE g.volume_count IS NOT NULL AND g.volume_mean IS NOT NULL AND g.volume_stddev IS NOT NULL) AS volume_max, any_value(c.m_volume) AS volume_mean,
       sqrt(sum(g.volume_count * (g.volume_stddev * g.volume_stddev + (g.volume_mean - c.m_volume) * (g.volume_mean - c.m_volume)))
            FILTER (WHERE g.volume_count IS NOT NULL AND g.volume_mean IS NOT NULL AND g.volume_stddev IS NOT NULL) / any_value(c.n_volume)) AS volume_stddev,
       any_value(c.n_volume_quote)::BIGINT AS volume_quote_count, min(g.volume_quote_min) FILTER (WHERE g.volume_quote_count IS NOT NULL AND g.volume_quote_mean IS NOT NULL AND g.volume_quote_stddev IS NOT NULL) AS volume_quote_min,
       max(g.volume_quote_max) FILTER (WHERE g.volume_quote_count IS NOT NULL AND g.volume_quote_mean IS NOT NULL AND g.volume_quote_stddev IS NOT NULL) AS volume_quote_max, any_value(c.m_volume_quote) AS volume_quote_mean,
       sqrt(sum(g.volume_quote_count * (g.volume_quote_stddev * g.volume_quote_stddev + (g.volume_quote_mean - c.m_volume_quote) * (g.volume_quote_mean - c.m_volume_quote)))
            FILTER (WHERE g.volume_quote_count IS NOT NULL AND g.volume_quote_mean IS NOT NULL AND g.volume_quote_stddev IS NOT NULL) / any_value(c.n_volume_quote)) AS volume_quote_stddev
FROM g JOIN c ON g.mk2 IS NOT DISTINCT FROM c.mk2 AND g.ik2 IS NOT DISTINCT FROM c.ik2 AND g.day IS NOT DISTINCT FROM c.day
GROUP BY g.mk2, g.ik2, g.day
