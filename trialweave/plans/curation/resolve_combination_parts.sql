-- uses: spellings, aliases
WITH
owners AS (SELECT DISTINCT alias, compound_name FROM aliases WHERE alias <> '-'),
pieces AS (
    SELECT
        drug, generate_subscripts(string_split(drug, '/'), 1) - 1 AS pos,
        regexp_replace(
            unnest(string_split(drug, '/')), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
        ) AS ingredient
    FROM spellings ANTI JOIN owners ON lower(drug) = alias
    WHERE contains(drug, '/')
)
SELECT drug, pos, ingredient, count(alias) AS n_owners, min(compound_name) AS compound_name
FROM pieces LEFT JOIN owners ON lower(ingredient) = alias
WHERE ingredient <> ''
GROUP BY ALL
