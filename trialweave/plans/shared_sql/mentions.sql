-- The corrected tokens that name a drug.
-- uses: tokens
SELECT tokens.*, coalesce(right_name, raw_drug) AS drug
FROM tokens LEFT JOIN corrections ON raw_drug = wrong_name
WHERE NOT starts_with(drug, 'ND:')
