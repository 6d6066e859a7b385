-- uses: spellings
SELECT drug, n_mentions FROM spellings ANTI JOIN ignored_names USING (drug)
