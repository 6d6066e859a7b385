-- uses: spellings
SELECT lower(drug) AS lower_name, count(*) AS n_spellings
FROM spellings
GROUP BY lower_name
ORDER BY n_spellings DESC, lower_name
LIMIT 10
