-- The nonempty lines of the hand-kept lists.
SELECT * FROM (
    SELECT file_path, list_kind, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM list_files)
)
WHERE line <> ''
