-- Notices breaking the alert rule, with the first failing check.
WITH n AS (SELECT DISTINCT * FROM spike_notices),
r AS (
    SELECT notice_id, key, metric,
           CASE WHEN metric IS NULL OR metric NOT IN ('price', 'volume', 'volumeQuote') THEN 'unknown_metric'
                WHEN baseline IS NULL THEN 'null_baseline'
                WHEN NOT (value > 3 * baseline) THEN 'not_above' END AS reason
    FROM n
)
SELECT * FROM r WHERE reason IS NOT NULL
