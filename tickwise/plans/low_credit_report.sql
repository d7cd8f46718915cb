-- Per UTC day of accepted polls: polls, credits spent, lowest balance, polls below 1.0 credit.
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
audit AS (
    SELECT snapshot_id, fetched_at, len(list_distinct(json_keys(body, '$.result')))::INTEGER AS entries,
           CASE WHEN json_type(body, '$.allowance.cost') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(json_extract_string(body, '$.allowance.cost') AS DECIMAL(38,18)) END AS cost,
           CASE WHEN json_type(body, '$.allowance.remaining') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(json_extract_string(body, '$.allowance.remaining') AS DECIMAL(38,18)) END AS remaining
    FROM acc
)
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS polls, sum(cost)::DECIMAL(38,18) AS total_cost,
       min(remaining) AS min_remaining, count(*) FILTER (WHERE remaining < 1.0) AS low_polls
FROM audit
GROUP BY day
