-- Both directions of every pair of drugs with a common trial.
-- uses: mentions
WITH tested AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS n_trials
    FROM (SELECT DISTINCT lower(drug) AS name, trial_id FROM mentions WHERE drug <> '' AND trial_id IS NOT NULL)
)
SELECT a.name AS drug_a, b.name AS drug_b, count(*) AS n_shared, a.n_trials AS n_a, b.n_trials AS n_b
FROM tested AS a JOIN tested AS b ON a.trial_id = b.trial_id AND a.name <> b.name
GROUP BY ALL
