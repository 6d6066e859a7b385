-- The cells in which a compound's two versions differ.
-- uses: sheet_versions
WITH cells AS (
    SELECT * REPLACE (nullif(cell, '') AS cell)
    FROM sheet_versions
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (compound_name, is_new, file_path, line_no))))
)
SELECT compound_name, column_name, old.cell AS old_value, new.cell AS new_value, new.file_path, new.line_no
FROM cells AS old JOIN cells AS new USING (compound_name, column_name)
WHERE new.is_new AND NOT old.is_new AND old.cell IS DISTINCT FROM new.cell
