-- uses: tokens
SELECT raw_drug, min(row_ord) AS first_ord FROM tokens GROUP BY raw_drug
