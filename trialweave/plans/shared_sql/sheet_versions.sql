-- Per compound name, the last catalog row and the last exported row.
-- uses: sheet_rows
(
    SELECT * EXCLUDE (row_ord), false AS is_new FROM compounds
    QUALIFY row_number() OVER (PARTITION BY compound_name ORDER BY row_ord DESC) = 1
)
UNION ALL BY NAME
(
    SELECT * EXCLUDE (landed_at), true AS is_new FROM sheet_rows
    QUALIFY row_number() OVER (PARTITION BY compound_name ORDER BY landed_at DESC, file_path DESC, line_no DESC) = 1
)
