-- uses: feed_lines
SELECT
    file_path, read_as, accepted,
    count(*) FILTER (is_data AND accepted AND len(fields) <= len(header)) AS n_loaded,
    count(*) FILTER (is_data) - n_loaded AS n_quarantined
FROM (
    SELECT
        *,
        list_has_all(header, ['ID', 'Drugs', 'Type', 'Ctl', 'MA']) AS accepted,
        line_no > 1 AND line <> '' AS is_data
    FROM feed_lines
)
GROUP BY file_path, read_as, accepted
