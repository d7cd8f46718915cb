-- Notices and distinct keys per UTC day, market of the key and stored metric.
WITH n AS (SELECT DISTINCT * FROM spike_notices)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, split_part(key, ':', 1) AS market, metric,
       count(DISTINCT notice_id) AS notices, count(DISTINCT key) AS keys
FROM n
GROUP BY day, market, metric
