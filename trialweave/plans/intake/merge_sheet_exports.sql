-- uses: cell_changes
SELECT
    compound_name,
    * EXCLUDE (compound_name, is_new, file_path, line_no),
    CASE
        WHEN NOT is_new THEN 'kept'
        WHEN compound_name NOT IN (SELECT compound_name FROM compounds) THEN 'inserted'
        WHEN compound_name IN (SELECT compound_name FROM cell_changes) THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM sheet_versions
QUALIFY row_number() OVER (PARTITION BY compound_name ORDER BY is_new DESC) = 1
