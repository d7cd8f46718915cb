-- Daily rejects by source and reason across snapshots, sample messages and sample rows.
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
),
r AS (SELECT DISTINCT * FROM sample_messages),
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
snapshot_rejects AS (
    SELECT fetched_at AS t, CASE WHEN status <> 200 THEN 'status' ELSE 'malformed' END AS reason
    FROM b WHERE status <> 200 OR coalesce(rt, '') <> 'OBJECT'
    UNION ALL SELECT fetched_at, reason FROM checked WHERE reason IS NOT NULL
),
sample_parts AS (
    SELECT DISTINCT seq, key, ts, price IS NULL OR volume IS NULL OR volume_quote IS NULL AS null_measure,
           split_part(key, ':', 1) AS m, CASE WHEN strpos(key, ':') > 0 THEN split_part(key, ':', 2) END AS i
    FROM tick_samples
),
sample_rejects AS (
    SELECT ts AS t, CASE WHEN key IS NULL THEN 'null_key' WHEN m = '' OR coalesce(i, '') = '' THEN 'no_instrument'
                         ELSE 'null_measure' END AS reason
    FROM sample_parts WHERE key IS NULL OR m = '' OR coalesce(i, '') = '' OR null_measure
),
all_rejects AS (
    SELECT t, 'snapshots' AS source, reason FROM snapshot_rejects
    UNION ALL SELECT timestamp, 'messages', reason FROM c WHERE reason IS NOT NULL
    UNION ALL SELECT t, 'samples', reason FROM sample_rejects
)
SELECT CAST(timezone('UTC', t) AS DATE) AS day, source, reason, count(*) AS rejects
FROM all_rejects GROUP BY ALL
