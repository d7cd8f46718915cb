-- Messages above three times their key's previous-hour mean (value * n > 3 * sum), in 15-minute digests.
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
b AS (
    SELECT key, window_start AS baseline_start, count(*) AS n,
           sum(price) AS s_price, sum(volume) AS s_volume, sum(volume_quote) AS s_volume_quote
    FROM w GROUP BY key, window_start
),
j AS (SELECT w.*, b.* EXCLUDE (key) FROM w JOIN b ON w.key = b.key AND b.baseline_start = w.window_start - INTERVAL 1 HOUR),
spikes AS (
    SELECT key, ts FROM j WHERE price * n > 3 * s_price
    UNION ALL SELECT key, ts FROM j WHERE volume * n > 3 * s_volume
    UNION ALL SELECT key, ts FROM j WHERE volume_quote * n > 3 * s_volume_quote
),
placed AS (SELECT key, to_timestamp((epoch_us(ts) // 900000000) * 900) AS window_start FROM spikes)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS notifications,
       list_sort(list_distinct(list(key))) AS keys
FROM placed GROUP BY window_start
