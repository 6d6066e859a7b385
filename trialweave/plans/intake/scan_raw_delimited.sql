-- uses: feed_byte_lines
WITH
records AS (
    SELECT *, first(fields) OVER in_file AS header, row_number() OVER in_file AS place
    FROM (
        SELECT
            file_path, line_no,
            [
                unhex(replace(field, ' ', ''))
                FOR field IN string_split(regexp_replace(bytes, '^(0D )+|(0D )+$', '', 'g'), '09 ')
            ] AS fields
        FROM feed_byte_lines
    )
    WHERE len(fields) > 1
    WINDOW in_file AS (PARTITION BY file_path ORDER BY line_no)
),
cells AS (
    SELECT file_path, line_no, col - 1 AS col_no, try(decode(header[col])) AS col_name, fields[col] AS cell
    FROM (SELECT *, generate_subscripts(header, 1) AS col FROM records WHERE place > 1)
)
SELECT
    file_path, line_no, col_no, col_name,
    bool_and(cell IS NULL OR try(decode(cell)) IS NOT NULL) OVER (PARTITION BY file_path, col_no) AS is_text,
    CASE WHEN is_text THEN try(decode(cell)) END AS text_value,
    CASE WHEN NOT is_text THEN hex(cell) END AS hex_value
FROM cells
