-- Samples per key and hour as polled from snapshots, sent as messages and counted in the stored statistics.
WITH polled AS (
WITH s AS (SELECT DISTINCT * FROM market_snapshots),
a AS (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END AS bt FROM s),
b AS (SELECT *, CASE WHEN bt = 'OBJECT' THEN json_type(body, '$.result') END AS rt FROM a),
acc AS (SELECT * FROM b WHERE status = 200 AND rt = 'OBJECT'),
e AS (
    SELECT acc.snapshot_id, acc.fetched_at, j.key, j.id, j.value AS v
    FROM acc, json_each(acc.body, '$.result') AS j
),
last AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY snapshot_id, key ORDER BY id DESC) = 1),
f AS (
    SELECT *,
           json_type(v, '$.price') AS t_price,
           json_type(v, '$.price.last') AS t_last, json_type(v, '$.volume') AS t_vol, json_type(v, '$.volumeQuote') AS t_q,
           json_extract_string(v, '$.price.last') AS s_last, json_extract_string(v, '$.volume') AS s_vol,
           json_extract_string(v, '$.volumeQuote') AS s_q
    FROM last
),
checked AS (
    SELECT *,
           CASE WHEN strpos(key, ':') = 0 OR split_part(key, ':', 1) = '' OR split_part(key, ':', 2) = '' THEN 'no_instrument'
                WHEN coalesce(t_price, 'NULL') = 'NULL' OR coalesce(t_last, 'NULL') = 'NULL'
                     OR coalesce(t_vol, 'NULL') = 'NULL' OR coalesce(t_q, 'NULL') = 'NULL' THEN 'null_measure'
                WHEN abs(s_last::DOUBLE) >= 1e20 OR abs(s_vol::DOUBLE) >= 1e20 OR abs(s_q::DOUBLE) >= 1e20 THEN 'out_of_range'
           END AS reason
    FROM f
),
samples AS (
    SELECT snapshot_id, key, fetched_at AS ts, split_part(key, ':', 1) AS market, split_part(key, ':', 2) AS instrument,
           CAST(s_last AS DECIMAL(38,18)) AS price, CAST(s_vol AS DECIMAL(38,18)) AS volume,
           CAST(s_q AS DECIMAL(38,18)) AS volume_quote
    FROM checked WHERE reason IS NULL
)
SELECT key, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS window_start, count(*) AS n FROM samples GROUP BY ALL
),
sent AS (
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
)
SELECT key, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS window_start, count(*) AS n FROM decoded GROUP BY ALL
),
counted AS (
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
SELECT key, window_start, coalesce(price_count, 0) AS n FROM stored
),
hours AS (
    SELECT key, window_start, sum(p)::BIGINT AS polled, sum(s)::BIGINT AS sent, sum(c)::BIGINT AS counted
    FROM (SELECT key, window_start, n AS p, 0 AS s, 0 AS c FROM polled
          UNION ALL SELECT key, window_start, 0, n, 0 FROM sent
          UNION ALL SELECT key, window_start, 0, 0, n FROM counted)
    GROUP BY key, window_start
)
SELECT *, CASE WHEN sent < polled THEN 'sampler' WHEN counted < sent THEN 'aggregator' END AS lost_at FROM hours
