-- One row per notice id.
WITH n AS (SELECT DISTINCT * FROM spike_notices)
SELECT notice_id, key, ts, metric, value, baseline, published_at FROM n
