-- uses: spellings, candidates
SELECT nullif(drug, '') AS drug, nullif(array_to_string(cids, ','), '') AS cids
FROM spellings JOIN candidates ON lower(spellings.drug) = lower_name
