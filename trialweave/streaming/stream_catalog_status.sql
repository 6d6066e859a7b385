-- uses: mentions
SELECT
    compounds.row_ord, compound_name,
    concat_ws(', ', CASE WHEN count(drug) > 0 THEN 'Covid trial' END, compounds.drug_status) AS drug_status,
    count(drug) AS n_mentions, max(posted_at) AS last_posted_at
FROM compounds LEFT JOIN mentions ON compound_name = drug AND raw_id IS NOT NULL
GROUP BY compounds.row_ord, compound_name, compounds.drug_status
