-- The feed with each row's trial id and URL.
SELECT
    *,
    CASE WHEN linked THEN regexp_extract(raw_id, '^<a href="[^"]*">([^<]*)</a>', 1) ELSE raw_id END AS trial_id,
    CASE WHEN linked THEN regexp_extract(raw_id, '^<a href="([^"]*)"', 1) END AS trial_url,
    CASE ctl WHEN 'Y' THEN true WHEN 'N' THEN false END AS is_ctl,
    CASE ma WHEN 'Y' THEN true WHEN 'N' THEN false END AS is_ma
FROM (SELECT *, regexp_matches(raw_id, '^<a href="[^"]*">[^<]*</a>') AS linked FROM trials)
