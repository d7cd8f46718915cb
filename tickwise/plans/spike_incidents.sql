-- Notices of a key and measure, cut where more than 15 minutes lie between two of them.
WITH notices AS (SELECT DISTINCT * FROM spike_notices),
named AS (SELECT key, CASE lower(replace(metric, '_', '')) WHEN 'price' THEN 'price' WHEN 'volume' THEN 'volume' WHEN 'volumequote' THEN 'volumeQuote' ELSE metric END AS measure, ts, notice_id, value, baseline FROM notices),
cut AS (
    SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 15 MINUTE, false)::INT AS opens
    FROM named WINDOW w AS (PARTITION BY key, measure ORDER BY ts, notice_id)
),
runs AS (SELECT *, sum(opens) OVER (PARTITION BY key, measure ORDER BY ts, notice_id) AS run FROM cut)
SELECT key, measure, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS notices, max(value) AS peak_value,
       max(value::DOUBLE / baseline::DOUBLE) FILTER (baseline > 0) AS peak_ratio
FROM runs GROUP BY key, measure, run
