-- uses: spellings
SELECT
    lower(drug) AS lower_name, count(*) AS n_spellings, string_agg(drug, '|' ORDER BY drug) AS spellings,
    row_number() OVER (ORDER BY n_spellings DESC, lower_name) AS place
FROM spellings
GROUP BY lower_name
HAVING n_spellings > 1
