-- The refreshed catalog with each row's searchable text.
-- uses: refreshed
SELECT
    *,
    lower(array_to_string(
        [
            regexp_replace(coalesce(cell, ''), '<[^>]*>', '', 'g')
            FOR cell IN [
                compound_name, clinical_name, clinical_provider, drug_status, pubchem, other_names,
                affinity_type, affinity_nm, human_target, viral_bait, mechanism, trials_html, refs
            ]
        ],
        '  '
    )) AS text
FROM refreshed
