-- Every distinct non-null key with its market, instrument and validity.
SELECT key, split_part(key, ':', 1) AS market,
       CASE WHEN strpos(key, ':') > 0 THEN split_part(key, ':', 2) END AS instrument,
       split_part(key, ':', 1) <> '' AND coalesce(CASE WHEN strpos(key, ':') > 0 THEN split_part(key, ':', 2) END, '') <> '' AS valid
FROM (SELECT DISTINCT key FROM tick_samples WHERE key IS NOT NULL)
