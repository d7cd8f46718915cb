-- Per key and hour with a repeated seq: rows, distinct seqs and repeats.
WITH w AS (SELECT *, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS window_start FROM tick_samples WHERE key IS NOT NULL)
SELECT key, window_start, count(*) AS row_count, count(DISTINCT seq) AS distinct_seqs,
       count(*) - count(DISTINCT seq) AS repeated_rows
FROM w
GROUP BY key, window_start
HAVING count(*) > count(DISTINCT seq)
