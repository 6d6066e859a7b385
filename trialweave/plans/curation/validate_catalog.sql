-- uses: entries
SELECT row_ord, unnest(list_filter(problems, lambda found: found IS NOT NULL)) AS problem, compound_name
FROM (
    SELECT
        row_ord, compound_name,
        [
            CASE WHEN count(*) OVER (PARTITION BY compound_name) > 1 THEN 'repeated_name' END,
            CASE WHEN count(DISTINCT compound_name) OVER (PARTITION BY lower(compound_name)) > 1
                THEN 'case_variant' END,
            CASE WHEN regexp_matches(compound_name, '^[\pZ\t-\r\x1c-\x1f\x85]|[\pZ\t-\r\x1c-\x1f\x85]$')
                THEN 'padded_name' END,
            CASE WHEN pubchem <> '' AND number IS NULL THEN 'bad_identifier' END,
            CASE WHEN number IS NOT NULL AND count(DISTINCT compound_name) OVER (PARTITION BY number) > 1
                THEN 'shared_identifier' END,
            CASE WHEN len(affinities) > 0 AND len(measures) = 0 THEN 'untyped_values' END,
            CASE WHEN len(measures) > len(affinities) THEN 'surplus_types' END
        ] AS problems
    FROM entries
)
