-- The registry's distinct identifiers for each lower-cased name, best first.
SELECT lower_name, list(cid ORDER BY best_rank NULLS LAST, cid) AS cids
FROM (
    SELECT lower(lookup_name) AS lower_name, cid, min(hit_rank) AS best_rank
    FROM name_registry WHERE cid IS NOT NULL GROUP BY ALL
)
GROUP BY lower_name
