-- uses: code_lines
SELECT *, coalesce(contains(trial_code, 'NCT0'), false) AS fetchable FROM code_lines
