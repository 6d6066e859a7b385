-- uses: fetches
SELECT trial_code, min(row_ord) AS first_ord, count(DISTINCT fetch_id) AS n_attempts, max(fetched_at) AS last_attempt_at
FROM trial_codes LEFT JOIN fetches USING (trial_code)
WHERE contains(trial_code, 'NCT0')
GROUP BY trial_code
HAVING count(*) FILTER (usable) = 0
