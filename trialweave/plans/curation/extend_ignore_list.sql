-- uses: handled_mentions, candidates
SELECT drug, first(reason ORDER BY row_ord) AS reason, false AS added
FROM ignored_names
WHERE drug IS NOT NULL
GROUP BY drug
UNION ALL
SELECT drug, first(trial_type ORDER BY row_ord), true
FROM handled_mentions ANTI JOIN candidates ON lower(drug) = lower_name
WHERE handling = 'missing' AND trial_type IS DISTINCT FROM 'Drug Repurposing'
GROUP BY drug
