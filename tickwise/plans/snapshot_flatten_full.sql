-- Every distinct entry of accepted snapshots with all summary fields; unusable fields are null.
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
SELECT snapshot_id, fetched_at, key,
       CASE WHEN json_type(v, '$.price.last') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND abs(json_extract_string(v, '$.price.last')::DOUBLE) < 1e20 THEN CAST(json_extract_string(v, '$.price.last') AS DECIMAL(38,18)) END AS last,
       CASE WHEN json_type(v, '$.price.high') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND abs(json_extract_string(v, '$.price.high')::DOUBLE) < 1e20 THEN CAST(json_extract_string(v, '$.price.high') AS DECIMAL(38,18)) END AS high,
       CASE WHEN json_type(v, '$.price.low') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND abs(json_extract_string(v, '$.price.low')::DOUBLE) < 1e20 THEN CAST(json_extract_string(v, '$.price.low') AS DECIMAL(38,18)) END AS low,
       CASE WHEN json_type(v, '$.price.change.percentage') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND abs(json_extract_string(v, '$.price.change.percentage')::DOUBLE) < 1e20 THEN CAST(json_extract_string(v, '$.price.change.percentage') AS DECIMAL(38,18)) END AS change_percentage,
       CASE WHEN json_type(v, '$.price.change.absolute') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND abs(json_extract_string(v, '$.price.change.absolute')::DOUBLE) < 1e20 THEN CAST(json_extract_string(v, '$.price.change.absolute') AS DECIMAL(38,18)) END AS change_absolute,
       CASE WHEN json_type(v, '$.volume') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND abs(json_extract_string(v, '$.volume')::DOUBLE) < 1e20 THEN CAST(json_extract_string(v, '$.volume') AS DECIMAL(38,18)) END AS volume,
       CASE WHEN json_type(v, '$.volumeQuote') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND abs(json_extract_string(v, '$.volumeQuote')::DOUBLE) < 1e20 THEN CAST(json_extract_string(v, '$.volumeQuote') AS DECIMAL(38,18)) END AS volume_quote
FROM last
