-- uses: code_lines
SELECT trial_code, count(*) AS n_lines, count(DISTINCT file_path) AS n_files FROM code_lines GROUP BY trial_code
