-- uses: sheet_lines
SELECT file_path, line_no, line FROM sheet_lines WHERE line <> ''
