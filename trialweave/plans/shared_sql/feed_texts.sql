-- Each feed file with one character per byte, and the encoding to read it with.
SELECT
    file_path, landed_at, content,
    coalesce(array_to_string(
        list_transform(regexp_extract_all(hex(content), '..'), lambda byte: chr(('0x' || byte)::INT)), ''
    ), '') AS byte_text,
    CASE WHEN regexp_matches(byte_text, '[\x81\x8d\x8f\x90\x9d]') THEN 'latin1' ELSE 'windows-1252' END AS read_as
FROM feed_files
