-- Every line of every sheet export.
SELECT file_path, landed_at, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM (SELECT *, string_split(replace(content, chr(13), ''), chr(10)) AS lines FROM sheet_files)
