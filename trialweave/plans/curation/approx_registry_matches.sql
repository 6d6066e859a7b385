-- uses: spellings, candidates
WITH
names AS (
    SELECT lower_name AS name, true AS known FROM candidates
    UNION
    SELECT lower(drug), false FROM spellings ANTI JOIN candidates ON lower(drug) = lower_name
),
grams AS (
    SELECT name, known, len(all_grams) AS n_grams, unnest(all_grams) AS gram
    FROM (SELECT *, list_distinct([substr(name, i, 3) FOR i IN range(1, length(name) - 1)]) AS all_grams FROM names)
)
SELECT a.name AS lower_name, b.name AS registry_name, count(*) / (a.n_grams + b.n_grams - count(*)) AS similarity
FROM grams AS a JOIN grams AS b USING (gram)
WHERE b.known AND NOT a.known
GROUP BY a.name, b.name, a.n_grams, b.n_grams
HAVING similarity >= 0.7::DOUBLE
