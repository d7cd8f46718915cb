-- Samples more than one hour older than the latest earlier-arriving sample of the key.
WITH s AS (SELECT DISTINCT seq, key, ts FROM tick_samples WHERE key IS NOT NULL),
p AS (
    SELECT *, max(ts) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM s
)
SELECT seq, key, ts, prior_max, (epoch_us(prior_max) - epoch_us(ts)) / 1e6 AS lateness_seconds
FROM p
WHERE ts < prior_max - INTERVAL 1 HOUR
