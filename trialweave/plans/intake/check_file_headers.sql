-- uses: feed_texts, sheet_survivors, sheet_names
WITH files AS (
    SELECT
        'feed' AS file_kind, file_path,
        string_split(split_part(replace(byte_text, chr(13), ''), chr(10), 1), chr(9)) AS found,
        ['ID', 'Title', 'Drugs', 'Type', 'Ctl', 'MA', 'Posted'] AS expected,
        ['ID', 'Drugs', 'Type', 'Ctl', 'MA'] AS required
    FROM feed_texts
    UNION ALL
    SELECT
        'sheet', file_path, coalesce(header, []), (SELECT list FROM sheet_names),
        ['Page', 'Compound Name', 'Clinical name', 'Other names', 'Drug Status']
    FROM sheet_files LEFT JOIN (SELECT file_path, header FROM sheet_survivors WHERE place = 1) USING (file_path)
)
SELECT
    file_kind, file_path, header,
    CASE WHEN list_contains(expected, header) THEN 'missing' ELSE 'unknown' END AS problem,
    list_contains(required, header) AS blocking
FROM (SELECT *, unnest(list_distinct(found || expected)) AS header FROM files)
WHERE header <> '' AND list_contains(found, header) <> list_contains(expected, header)
