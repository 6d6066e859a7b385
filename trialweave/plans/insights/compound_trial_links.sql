-- uses: linked_mentions
SELECT
    compound_name, trial_id, min(row_ord) AS first_ord,
    max(
        CASE WHEN drug = compound_name THEN 'exact' WHEN lower(drug) = lower(compound_name) THEN 'case' ELSE 'alias' END
    ) AS matched_by
FROM linked_mentions
GROUP BY ALL
