-- The catalog with trials attached by exact name, after a join through the alias index.
-- uses: mentions, aliases
SELECT
    row_ord,
    compound_name,
    coalesce(array_to_string(clinical_list, ', '), '') AS clinical_name,
    coalesce(array_to_string(other_list, ', '), '') AS other_names,
    clinical_provider,
    concat_ws(', ', CASE WHEN trials_html IS NOT NULL THEN 'Covid trial' END, drug_status) AS drug_status,
    pubchem, drugbank, affinity_type, affinity_nm, human_target, viral_bait, mechanism, refs,
    biochemical_provider, promising, notes, trials_html
FROM entries
LEFT JOIN (
    SELECT drug, string_agg(raw_id, ', ' ORDER BY mentions.row_ord) AS trials_html
    FROM mentions JOIN aliases ON lower(drug) = alias
    GROUP BY drug
) ON compound_name = drug
