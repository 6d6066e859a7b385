-- The corrected tokens of the loaded feed lines that name a drug.
-- uses: feed_rows
SELECT *, coalesce(right_name, raw_drug) AS drug
FROM (SELECT *, unnest(regexp_split_to_array(drugs, ',[\pZ\t-\r\x1c-\x1f\x85]*')) AS raw_drug FROM feed_rows)
LEFT JOIN corrections ON raw_drug = wrong_name
WHERE NOT starts_with(drug, 'ND:')
