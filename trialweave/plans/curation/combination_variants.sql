-- uses: spellings
SELECT *, first(drug) OVER (PARTITION BY combination ORDER BY n_mentions DESC, drug) AS preferred
FROM (
    SELECT
        drug,
        array_to_string(list_sort([
            lower(regexp_replace(piece, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'))
            FOR piece IN string_split(drug, '/')
        ]), '/') AS combination,
        n_mentions
    FROM spellings
    WHERE contains(drug, '/')
)
QUALIFY count(*) OVER (PARTITION BY combination) > 1
