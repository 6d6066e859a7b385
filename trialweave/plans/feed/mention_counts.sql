-- uses: spellings, aliases
SELECT drug, n_mentions, n_mentions * count(*) AS n_joined, row_number() OVER (ORDER BY n_joined DESC, drug) AS place
FROM spellings LEFT JOIN aliases ON lower(drug) = alias
GROUP BY drug, n_mentions
