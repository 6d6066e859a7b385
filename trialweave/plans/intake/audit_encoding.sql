-- uses: feed_byte_lines, feed_texts
WITH
headers AS (
    SELECT file_path, string_split(split_part(replace(byte_text, chr(13), ''), chr(10), 1), chr(9)) AS names
    FROM feed_texts
),
cells AS (
    SELECT landed_at, unnest(names) AS column_name, unnest(string_split(replace(bytes, '0D ', ''), '09 ')) AS cell
    FROM feed_byte_lines JOIN headers USING (file_path)
    WHERE line_no > 1
)
SELECT
    date_trunc('month', landed_at AT TIME ZONE 'UTC')::DATE AS landed_month,
    column_name,
    count(*) AS n_values,
    count(*) FILTER (regexp_matches(cell, '[89A-F]. ')) AS n_non_ascii,
    count(*) FILTER (try(decode(unhex(replace(cell, ' ', '')))) IS NULL) AS n_invalid_utf8,
    min(replace(cell, ' ', '')) FILTER (regexp_matches(cell, '[89A-F]. ')) AS sample_hex
FROM cells
WHERE column_name <> '' AND cell <> ''
GROUP BY ALL
