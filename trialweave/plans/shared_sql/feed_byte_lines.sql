-- Each feed line as its bytes in hexadecimal, every byte followed by a space.
SELECT file_path, landed_at, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS bytes
FROM (SELECT *, string_split(regexp_replace(hex(content), '..', '\0 ', 'g'), '0A ') AS lines FROM feed_files)
