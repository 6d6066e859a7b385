-- uses: handled_mentions, candidates
SELECT drug, coalesce(array_to_string(cids, ','), '') AS pubchem, row_number() OVER (ORDER BY drug) AS line_no
FROM (SELECT DISTINCT drug FROM handled_mentions WHERE handling = 'missing')
LEFT JOIN candidates ON lower(drug) = lower_name
