SELECT
    min(row_ord) AS first_ord, trial_code, last(drug ORDER BY row_ord) AS drug, max(row_ord) AS last_ord,
    row_number() OVER (ORDER BY first_ord) AS place
FROM trial_codes
GROUP BY trial_code
