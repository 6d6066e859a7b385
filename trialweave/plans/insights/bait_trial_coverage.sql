-- uses: mentions, aliases
SELECT
    viral_bait, count(DISTINCT compound_name) AS n_compounds, count(DISTINCT target) AS n_targets,
    count(DISTINCT compound_name) FILTER (trialled) AS n_trialled_compounds,
    count(DISTINCT target) FILTER (trialled) AS n_trialled_targets
FROM (
    SELECT
        viral_bait, compound_name, unnest(targets || [NULL]) AS target,
        row_ord IN (
            SELECT aliases.row_ord FROM aliases JOIN mentions ON lower(drug) = alias AND alias <> '-'
        ) AS trialled
    FROM entries
)
GROUP BY viral_bait
