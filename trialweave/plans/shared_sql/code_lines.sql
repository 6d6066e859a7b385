-- The first field of each well-quoted line of the code lists.
-- uses: list_lines
SELECT
    file_path, line_no,
    nullif(
        CASE
            WHEN line LIKE '"%' THEN replace(regexp_extract(line, '^"((?:[^"]|"")*)"', 1), '""', '"')
            ELSE split_part(line, ',', 1)
        END,
        ''
    ) AS trial_code
FROM list_lines
WHERE list_kind = 'codes' AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
