-- uses: ignore_lines
SELECT file_path, line_no, drug, reason FROM ignore_lines WHERE n_fields <= 2
