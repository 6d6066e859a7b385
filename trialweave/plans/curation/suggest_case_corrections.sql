-- uses: spellings
SELECT
    drug AS wrong_name,
    coalesce(catalogued, first(drug) OVER (PARTITION BY lower(drug) ORDER BY n_mentions DESC, drug)) AS right_name,
    CASE WHEN catalogued IS NULL THEN 'majority' ELSE 'catalog' END AS basis,
    n_mentions
FROM spellings
LEFT JOIN (
    SELECT lower(compound_name) AS lower_name, min(compound_name) AS catalogued FROM compounds GROUP BY ALL
) ON lower(drug) = lower_name
QUALIFY drug <> right_name AND drug NOT IN (SELECT compound_name FROM compounds)
