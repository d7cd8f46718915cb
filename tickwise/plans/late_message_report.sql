-- Messages more than 60 s older than the latest earlier message of their partition.
WITH r AS (SELECT DISTINCT partition, "offset", key, timestamp FROM sample_messages),
p AS (
    SELECT *, max(timestamp) OVER (PARTITION BY partition ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM r
)
SELECT partition, "offset", key, timestamp, prior_max, (epoch_us(prior_max) - epoch_us(timestamp)) / 1e6 AS lateness_seconds
FROM p
WHERE timestamp < prior_max - INTERVAL 60 SECOND
