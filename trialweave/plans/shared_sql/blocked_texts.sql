-- Each catalog row's number of links and its searchable text, from whose links tags are deleted block by block.
-- uses: refreshed, link_blocks
SELECT
    row_ord, compound_name AS drug, coalesce(n_links, 0) AS n_links,
    lower(array_to_string(
        [
            regexp_replace(coalesce(cell, ''), '<[^>]*>', '', 'g')
            FOR cell IN [
                compound_name, clinical_name, clinical_provider, drug_status, pubchem, other_names,
                affinity_type, affinity_nm, human_target, viral_bait, mechanism
            ]
        ] || [coalesce(links, ''), regexp_replace(coalesce(refs, ''), '<[^>]*>', '', 'g')],
        '  '
    )) AS text
FROM refreshed
LEFT JOIN (
    SELECT
        drug AS owner, sum(n_links)::BIGINT AS n_links,
        string_agg(regexp_replace(trials_html, '<[^>]*>', '', 'g'), ', ' ORDER BY block_no) AS links
    FROM link_blocks
    GROUP BY drug
) ON compound_name = owner
