WITH cited AS (
    SELECT compound_name, CASE WHEN contains(ref, 'PMID:') THEN lower(ref) ELSE ref END AS ref_key
    FROM (
        SELECT
            compound_name,
            regexp_replace(
                unnest(string_split(refs, ',')), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
            ) AS ref
        FROM compounds
    )
    WHERE ref <> ''
)
SELECT
    ref_key, count(*) AS n_citations, count(DISTINCT compound_name) AS n_compounds,
    count(DISTINCT compound_name) FILTER (n_keys = 1) AS n_sole_source
FROM (SELECT *, count(DISTINCT ref_key) OVER (PARTITION BY compound_name) AS n_keys FROM cited)
GROUP BY ref_key
