-- One row per sample (distinct seq) failing a check, with the first reason.
WITH parts AS (
    SELECT DISTINCT seq, key, price IS NULL OR volume IS NULL OR volume_quote IS NULL AS null_measure,
           split_part(key, ':', 1) AS m,
           CASE WHEN strpos(key, ':') > 0 THEN split_part(key, ':', 2) END AS i
    FROM tick_samples
)
SELECT seq, key,
       CASE WHEN key IS NULL THEN 'null_key'
            WHEN m = '' OR coalesce(i, '') = '' THEN 'no_instrument'
            ELSE 'null_measure' END AS reason
FROM parts
WHERE key IS NULL OR m = '' OR coalesce(i, '') = '' OR null_measure
