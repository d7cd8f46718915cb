-- Each notice with its key's stored statistics of the 24 hours before its own hour.
WITH stored AS (
    -- The latest revision per key and window by greatest (timestamp, partition, offset).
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
    stored AS (SELECT key, window_start, window_end, market, instrument, emitted_at, price_count, price_min, price_max, price_mean, price_stddev, volume_count, volume_min, volume_max, volume_mean, volume_stddev, volume_quote_count, volume_quote_min, volume_quote_max, volume_quote_mean, volume_quote_stddev FROM ranked WHERE rn = 1)
    SELECT * FROM stored
),
levels AS (
    SELECT key, window_start, 'price' AS measure, price_count AS n, price_min AS lo, price_max AS hi, price_mean AS mean FROM stored
    UNION ALL SELECT key, window_start, 'volume', volume_count, volume_min, volume_max, volume_mean FROM stored
    UNION ALL SELECT key, window_start, 'volumeQuote', volume_quote_count, volume_quote_min, volume_quote_max, volume_quote_mean FROM stored
),
notices AS (
    SELECT DISTINCT notice_id, key, ts, value,
           CASE replace(lower(metric), '_', '') WHEN 'price' THEN 'price' WHEN 'volume' THEN 'volume' WHEN 'volumequote' THEN 'volumeQuote' END AS measure,
           to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour
    FROM spike_notices
)
SELECT notice_id, n.key, ts, n.measure, value, count(l.n) AS hours,
       min(lo) AS usual_min, max(hi) AS usual_max, sum(mean * l.n) / sum(l.n) AS usual_mean
FROM notices n
LEFT JOIN levels l ON l.key = n.key AND l.measure = n.measure AND l.n > 0 AND lo IS NOT NULL AND hi IS NOT NULL AND mean IS NOT NULL
    AND epoch_us(l.window_start) < epoch_us(hour) AND epoch_us(l.window_start) >= epoch_us(hour) - 86400000000
GROUP BY notice_id, n.key, ts, n.measure, value
