-- The lines of the ignore lists, with their number of fields.
-- uses: list_lines, null_tokens
SELECT
    file_path, line_no, line, len(fields) AS n_fields,
    CASE WHEN fields[1] NOT IN (SELECT unnest(list) FROM null_tokens) THEN fields[1] END AS drug,
    CASE WHEN fields[2] NOT IN (SELECT unnest(list) FROM null_tokens) THEN fields[2] END AS reason
FROM (
    SELECT
        *,
        list_transform(
            regexp_extract_all(line || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1),
            lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        ) AS fields
    FROM list_lines
    WHERE list_kind = 'ignore' AND line_no > 1
)
