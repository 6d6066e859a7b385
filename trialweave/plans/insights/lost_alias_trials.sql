-- uses: linked_mentions
SELECT
    compound_name, drug, count(DISTINCT trial_id) AS n_trials,
    count(DISTINCT trial_id) FILTER (attached IS NULL) AS n_lost
FROM linked_mentions
LEFT JOIN (
    SELECT DISTINCT drug AS compound_name, trial_id, true AS attached FROM mentions
) USING (compound_name, trial_id)
WHERE drug <> compound_name
GROUP BY ALL
