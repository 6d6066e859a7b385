-- Each mention spelling once.
-- uses: mentions
SELECT drug, count(*) AS n_mentions, min(row_ord) AS first_ord FROM mentions GROUP BY drug
