-- uses: refreshed, link_blocks
WITH lists AS (
    SELECT drug, string_agg(lower(regexp_replace(trials_html, '<[^>]*>', '', 'g')), ', ' ORDER BY block_no) AS links
    FROM link_blocks
    WHERE drug IN (SELECT compound_name FROM refreshed)
    GROUP BY drug
), entries AS (
    SELECT
        [
            lower(regexp_replace(coalesce(cell, ''), '<[^>]*>', '', 'g'))
            FOR cell IN [
                compound_name, clinical_name, clinical_provider, drug_status, pubchem, other_names,
                affinity_type, affinity_nm, human_target, viral_bait, mechanism, refs
            ]
        ] AS cells,
        CASE WHEN compound_name IN (SELECT drug FROM lists) THEN 'L' ELSE '' END AS mark
    FROM refreshed
), texts AS (
    SELECT array_to_string(cells[:-2] || [mark, cells[-1]], '  ') AS text FROM entries
    UNION ALL
    SELECT '  ' || links || '  ' FROM lists
), passages AS (SELECT unnest([text[i:i + 287] FOR i IN range(1, length(text) + 1, 256)]) AS text FROM texts)
SELECT gram, count(*) AS n_passages
FROM (SELECT unnest(list_distinct([text[i:i + 2] FOR i IN range(1, length(text) + 1)])) AS gram FROM passages)
GROUP BY gram
