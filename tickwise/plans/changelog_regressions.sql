-- Revisions whose count is below the greatest earlier count of the same key and window.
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
ordered AS (
    SELECT *, max(price_count) OVER (PARTITION BY key, window_start ORDER BY emitted_at, partition, "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_count
    FROM revisions
)
SELECT partition, "offset", key, window_start, emitted_at, price_count AS count, prior_max_count
FROM ordered WHERE price_count < prior_max_count
