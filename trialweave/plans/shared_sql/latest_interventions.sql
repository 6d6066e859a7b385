-- The drug interventions of each code's latest record that has any.
-- uses: drug_interventions
SELECT * FROM drug_interventions
QUALIFY rank() OVER (PARTITION BY trial_code ORDER BY fetched_at DESC, fetch_id DESC) = 1
