-- uses: tokens, aliases
SELECT
    wrong_name, right_name, count(raw_drug) AS n_hits, max(posted_at) AS last_hit_at,
    CASE
        WHEN right_name IN (SELECT compound_name FROM compounds) THEN 'name'
        WHEN lower(right_name) IN (SELECT alias FROM aliases) THEN 'alias'
        ELSE 'nothing'
    END AS reaches,
    right_name IN (SELECT wrong_name FROM corrections) AS chained
FROM corrections LEFT JOIN tokens ON raw_drug = wrong_name
GROUP BY wrong_name, right_name
