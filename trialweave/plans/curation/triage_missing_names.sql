-- uses: unresolved_names, missing_report, suggest_aliases_by_identifier, resolve_combination_parts
-- uses: suggest_spelling_corrections, extend_ignore_list
WITH proposals AS (
    SELECT drug, 1 AS rule, 'add_alias' AS action, first(compound_name ORDER BY best_rank, compound_ord) AS proposal
    FROM suggest_aliases_by_identifier GROUP BY drug
    UNION ALL
    SELECT drug, 2, 'add_compound', pubchem FROM missing_report SEMI JOIN candidates ON lower(drug) = lower_name
    UNION ALL
    SELECT drug, 3, 'split', string_agg(compound_name, ', ' ORDER BY pos)
    FROM resolve_combination_parts GROUP BY drug HAVING count(*) >= 2 AND min(n_owners) > 0
    UNION ALL
    SELECT drug, 4, 'correct', compound_name FROM suggest_spelling_corrections
    UNION ALL
    SELECT drug, 5, 'ignore', reason FROM extend_ignore_list WHERE added
    UNION ALL
    SELECT drug, 6, 'review', NULL FROM missing_report
)
SELECT drug, n_mentions, priority, action, proposal
FROM missing_report JOIN unresolved_names USING (drug) JOIN proposals USING (drug)
QUALIFY row_number() OVER (PARTITION BY drug ORDER BY rule) = 1
