-- Hourly statistics without the messages that came after their key was an hour past the end of theirs.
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
w AS (SELECT *, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS window_start FROM decoded),
timed AS (
    SELECT *, coalesce(max(ts) OVER (PARTITION BY key, partition ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                       >= window_start + INTERVAL 2 HOUR, false) AS late
    FROM w
)
SELECT key, split_part(key, ':', 1) AS market, split_part(key, ':', 2) AS instrument,
       window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) FILTER (NOT late) AS sample_count, count(*) FILTER (late) AS late_count,
       min(price) FILTER (NOT late) AS price_min, max(price) FILTER (NOT late) AS price_max,
       (avg(price) FILTER (NOT late))::DOUBLE AS price_mean,
       CASE WHEN min(price) FILTER (NOT late) = max(price) FILTER (NOT late) THEN 0.0
            ELSE stddev_pop(price::DOUBLE) FILTER (NOT late) END AS price_stddev,
       min(volume) FILTER (NOT late) AS volume_min, max(volume) FILTER (NOT late) AS volume_max,
       (avg(volume) FILTER (NOT late))::DOUBLE AS volume_mean,
       CASE WHEN min(volume) FILTER (NOT late) = max(volume) FILTER (NOT late) THEN 0.0
            ELSE stddev_pop(volume::DOUBLE) FILTER (NOT late) END AS volume_stddev,
       min(volume_quote) FILTER (NOT late) AS volume_quote_min, max(volume_quote) FILTER (NOT late) AS volume_quote_max,
       (avg(volume_quote) FILTER (NOT late))::DOUBLE AS volume_quote_mean,
       CASE WHEN min(volume_quote) FILTER (NOT late) = max(volume_quote) FILTER (NOT late) THEN 0.0
            ELSE stddev_pop(volume_quote::DOUBLE) FILTER (NOT late) END AS volume_quote_stddev
FROM timed GROUP BY key, window_start
