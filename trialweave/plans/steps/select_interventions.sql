-- uses: drug_interventions
SELECT fetch_id, pos, name, description FROM drug_interventions
