-- uses: mentions
SELECT row_number() OVER (ORDER BY min(row_ord)) AS place, trial_type, min(row_ord) AS first_ord
FROM mentions
GROUP BY trial_type
