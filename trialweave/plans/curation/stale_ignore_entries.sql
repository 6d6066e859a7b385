-- uses: spellings, aliases
SELECT
    row_ord, drug, coalesce(spellings.n_mentions, 0) AS n_mentions,
    CASE
        WHEN drug IS NULL THEN 'blank'
        WHEN row_ord > min(row_ord) OVER (PARTITION BY drug) THEN 'repeat'
        WHEN lower(drug) IN (SELECT alias FROM aliases) THEN 'catalogued'
        WHEN spellings.n_mentions > 0 THEN 'active'
        WHEN drug IN (SELECT wrong_name FROM corrections) THEN 'corrected'
        ELSE 'unused'
    END AS verdict
FROM ignored_names LEFT JOIN spellings USING (drug)
