-- uses: entries, candidates
SELECT
    row_ord, compound_name, pubchem, coalesce(array_to_string(cids, ','), '') AS candidates,
    CASE
        WHEN cids IS NULL THEN 'not_found'
        WHEN coalesce(pubchem, '') IN ('', '-') THEN 'fillable'
        WHEN list_contains([ltrim(cid, '0') FOR cid IN cids IF regexp_full_match(cid, '[0-9]+')], number)
            THEN 'confirmed'
        ELSE 'differs'
    END AS verdict
FROM entries LEFT JOIN candidates ON lower(compound_name) = lower_name
