-- uses: feed_texts
SELECT
    file_path,
    octet_length(content) AS n_bytes,
    len(regexp_extract_all(byte_text, '[\x80-\xff]')) AS n_non_ascii,
    len(regexp_extract_all(replace(byte_text, chr(13) || chr(10), ''), '\r')) AS n_stray_cr,
    try(decode(content)) IS NOT NULL AS valid_utf8,
    CASE WHEN NOT valid_utf8 THEN length(regexp_extract(
        byte_text,
        '^([\x00-\x7f]|[\xc2-\xdf][\x80-\xbf]'
        || '|(\xe0[\xa0-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]|\xed[\x80-\x9f])[\x80-\xbf]'
        || '|(\xf0[\x90-\xbf]|[\xf1-\xf3][\x80-\xbf]|\xf4[\x80-\x8f])[\x80-\xbf]{2})*'
    )) END AS first_bad_offset,
    read_as
FROM feed_texts
