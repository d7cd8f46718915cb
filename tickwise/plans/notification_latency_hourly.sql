-- Per UTC hour of notice time: notices, mean and max delay, notices later than 60 s.
WITH n AS (SELECT DISTINCT * FROM spike_notices),
d AS (SELECT *, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour_start, (epoch_us(published_at) - epoch_us(ts)) / 1e6 AS delay FROM n)
SELECT hour_start, count(*) AS notices, avg(delay) AS mean_delay, max(delay) AS max_delay,
       count(*) FILTER (WHERE delay > 60) AS late_notices
FROM d
GROUP BY hour_start
