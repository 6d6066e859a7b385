-- uses: drug_interventions
SELECT * FROM drug_interventions WHERE contains(trial_code, 'NCT0')
