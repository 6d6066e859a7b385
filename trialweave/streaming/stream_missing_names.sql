-- uses: handled_mentions, candidates
SELECT DISTINCT drug, cids[1] AS best_cid
FROM handled_mentions LEFT JOIN candidates ON lower(drug) = lower_name
WHERE handling = 'missing'
