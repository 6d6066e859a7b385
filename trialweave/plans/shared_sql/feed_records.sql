-- The feed lines that fit their header, as text columns.
-- uses: feed_lines, null_tokens
SELECT
    file_path, landed_at, line_no, read_as,
    list_has_all(header, ['ID', 'Drugs', 'Type', 'Ctl', 'MA']) AS accepted,
    cells[1] AS raw_id, cells[2] AS title, cells[3] AS drugs, cells[4] AS trial_type,
    cells[5] AS ctl, cells[6] AS ma, cells[7] AS posted_at
FROM (
    SELECT
        *,
        [
            CASE WHEN NOT list_contains(null_tokens, cell) THEN cell END
            FOR cell IN [
                fields[list_position(header, name)]
                FOR name IN ['ID', 'Title', 'Drugs', 'Type', 'Ctl', 'MA', 'Posted']
            ]
        ] AS cells
    FROM (SELECT *, (SELECT list FROM null_tokens) AS null_tokens FROM feed_lines)
    WHERE line_no > 1 AND line <> '' AND len(fields) <= len(header)
)
