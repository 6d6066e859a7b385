-- uses: spellings, aliases
SELECT drug, row_ord AS compound_ord, compound_name, min(hit_rank) AS best_rank
FROM spellings
JOIN name_registry ON lower(drug) = lower(lookup_name)
JOIN entries ON regexp_full_match(cid, '[0-9]+') AND ltrim(cid, '0') = number
WHERE lower(drug) NOT IN (SELECT alias FROM aliases)
GROUP BY ALL
