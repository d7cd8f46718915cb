-- Decoded sample messages above three times the stored previous-hour mean of their key (exact decimals).
WITH r AS (SELECT DISTINCT * FROM sample_messages),
p AS (
    SELECT *, split_part(key, ':', 1) AS km,
           CASE WHEN strpos(key, ':') > 0 THEN split_part(key, ':', 2) END AS ki,
           CASE WHEN json_valid(value) THEN json_type(value) END AS vt
    FROM r
),
t AS (
    SELECT *,
           CASE WHEN vt = 'OBJECT' THEN json_type(value, '$.price') END AS tp,
           CASE WHEN vt = 'OBJECT' THEN json_type(value, '$.volume') END AS tv,
           CASE WHEN vt = 'OBJECT' THEN json_type(value, '$.volumeQuote') END AS tq
    FROM p
),
c AS (
    SELECT *,
           CASE WHEN key IS NULL THEN 'null_key'
                WHEN km = '' OR coalesce(ki, '') = '' THEN 'no_instrument'
                WHEN coalesce(vt, '') <> 'OBJECT' THEN 'malformed'
                WHEN coalesce(tp, 'NULL') = 'NULL' OR coalesce(tv, 'NULL') = 'NULL' OR coalesce(tq, 'NULL') = 'NULL'
                    THEN 'null_measure'
                WHEN tp NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR tv NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                     OR tq NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                     OR abs(json_extract_string(value, '$.price')::DOUBLE) >= 1e20
                     OR abs(json_extract_string(value, '$.volume')::DOUBLE) >= 1e20
                     OR abs(json_extract_string(value, '$.volumeQuote')::DOUBLE) >= 1e20
                    THEN 'bad_measure'
           END AS reason
    FROM t
),
decoded AS (
    SELECT partition, "offset", key, timestamp AS ts,
           json_extract_string(value, '$.market') AS market,
           json_extract_string(value, '$.instrument') AS instrument,
           CAST(json_extract_string(value, '$.price') AS DECIMAL(38,18)) AS price,
           CAST(json_extract_string(value, '$.volume') AS DECIMAL(38,18)) AS volume,
           CAST(json_extract_string(value, '$.volumeQuote') AS DECIMAL(38,18)) AS volume_quote
    FROM c WHERE reason IS NULL
),
cr AS (SELECT DISTINCT * FROM stat_changelog),
cp AS (SELECT *, CASE WHEN json_valid(value) THEN json_type(value) END AS vt FROM cr),
ct AS (
    SELECT *, CASE WHEN vt = 'OBJECT' THEN json_type(value, '$.start') END AS t_start,
              CASE WHEN vt = 'OBJECT' THEN json_type(value, '$.end') END AS t_end
    FROM cp
),
revisions AS (
    SELECT partition, "offset", key, timestamp AS emitted_at, value,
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
    FROM ct
    WHERE key IS NOT NULL AND vt = 'OBJECT'
      AND t_start IN ('UBIGINT', 'BIGINT') AND t_end IN ('UBIGINT', 'BIGINT')
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY key, window_start
                                 ORDER BY emitted_at DESC, partition DESC, "offset" DESC) AS rn
    FROM revisions
),
stored AS (SELECT value, key, window_start, window_end, market, instrument, emitted_at, price_count, price_min, price_max, price_mean, price_stddev, volume_count, volume_min, volume_max, volume_mean, volume_stddev, volume_quote_count, volume_quote_min, volume_quote_max, volume_quote_mean, volume_quote_stddev FROM ranked WHERE rn = 1),
baselines AS (
    SELECT key, window_start AS baseline_start,
           CAST(json_extract_string(value, '$.priceStats.mean') AS DECIMAL(38,18)) AS b_price,
           CAST(json_extract_string(value, '$.volumeStats.mean') AS DECIMAL(38,18)) AS b_volume,
           CAST(json_extract_string(value, '$.volumeQuoteStats.mean') AS DECIMAL(38,18)) AS b_volume_quote
    FROM stored
),
j AS (
    SELECT d.*, b.* EXCLUDE (key)
    FROM decoded d JOIN baselines b
      ON d.key = b.key AND b.baseline_start = to_timestamp((epoch_us(d.ts) // 3600000000) * 3600 - 3600)
)
SELECT partition, "offset", key, ts, 'price' AS metric, price AS value, b_price::DOUBLE AS baseline FROM j WHERE price > 3 * b_price
UNION ALL SELECT partition, "offset", key, ts, 'volume', volume, b_volume::DOUBLE FROM j WHERE volume > 3 * b_volume
UNION ALL SELECT partition, "offset", key, ts, 'volume_quote', volume_quote, b_volume_quote::DOUBLE FROM j
WHERE volume_quote > 3 * b_volume_quote
