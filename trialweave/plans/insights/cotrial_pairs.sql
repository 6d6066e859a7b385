-- uses: cotrials
SELECT *, n_shared / (n_a + n_b - n_shared) AS overlap FROM cotrials WHERE drug_a < drug_b AND n_shared >= 2
