-- The well-quoted lines after the preamble that have a second field, with the first of them as header.
-- uses: sheet_lines
SELECT *, first(fields) OVER in_file AS header, row_number() OVER in_file AS place
FROM (
    SELECT
        *,
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        ) AS fields
    FROM sheet_lines
    WHERE line_no > 3 AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
)
WHERE fields[2] <> ''
WINDOW in_file AS (PARTITION BY file_path ORDER BY line_no)
