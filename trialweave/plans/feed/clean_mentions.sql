-- uses: mentions
SELECT row_ord, pos, trial_id, raw_drug, drug, trial_type FROM mentions
