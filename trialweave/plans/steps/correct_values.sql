-- uses: tokens
SELECT row_ord, pos, raw_drug, coalesce(right_name, raw_drug) AS drug
FROM tokens LEFT JOIN corrections ON raw_drug = wrong_name
