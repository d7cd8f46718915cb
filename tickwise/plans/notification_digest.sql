-- One digest per 15-minute window of notice time: distinct notices and sorted keys.
WITH n AS (SELECT DISTINCT * FROM spike_notices),
w AS (SELECT *, to_timestamp((epoch_us(ts) // 900000000) * 900) AS window_start FROM n)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(DISTINCT notice_id) AS notices,
       list_sort(list(DISTINCT key)) AS keys
FROM w
GROUP BY window_start
