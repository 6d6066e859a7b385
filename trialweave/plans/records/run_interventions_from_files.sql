-- uses: latest_interventions, code_lines
SELECT trial_code, pos, dense_rank() OVER (ORDER BY file_path, line_no) AS place, file_path, line_no, name, description
FROM latest_interventions
JOIN (
    SELECT * FROM code_lines WHERE contains(trial_code, 'NCT0')
    QUALIFY row_number() OVER (PARTITION BY trial_code ORDER BY file_path, line_no) = 1
) USING (trial_code)
