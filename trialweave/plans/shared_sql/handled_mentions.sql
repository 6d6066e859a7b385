-- The mentions, each resolved, ignored or missing.
-- uses: mentions, aliases
SELECT
    *,
    CASE
        WHEN lower(drug) IN (SELECT alias FROM aliases) THEN 'resolved'
        WHEN drug IN (SELECT drug FROM ignored_names) THEN 'ignored'
        ELSE 'missing'
    END AS handling
FROM mentions
