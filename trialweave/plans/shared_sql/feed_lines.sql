-- Each feed line decoded and cut into unquoted fields, with its file's header.
-- uses: feed_texts
SELECT *, first(fields) OVER (PARTITION BY file_path ORDER BY line_no) AS header
FROM (
    SELECT
        *,
        list_transform(
            string_split(line, chr(9)),
            lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        ) AS fields
    FROM (
        SELECT file_path, landed_at, read_as, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
        FROM (
            SELECT
                *,
                -- The bytes that windows-1252 and latin1 read differently, and their windows-1252 characters.
                array_to_string(
                    [chr(byte::INT) FOR byte IN range(128, 160) IF byte NOT IN (129, 141, 143, 144, 157)], ''
                ) AS bytes,
                '€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ' AS characters,
                CASE read_as WHEN 'latin1' THEN byte_text ELSE translate(byte_text, bytes, characters) END AS text,
                string_split(replace(text, chr(13), ''), chr(10)) AS lines
            FROM feed_texts
        )
    )
)
