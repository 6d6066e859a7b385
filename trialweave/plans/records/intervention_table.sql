-- uses: latest_interventions
SELECT trial_code, pos, min(row_ord) AS first_ord, name, description
FROM latest_interventions JOIN trial_codes USING (trial_code)
WHERE contains(trial_code, 'NCT0')
GROUP BY ALL
