-- The sheet records that have a name.
-- uses: sheet_cells
SELECT * FROM sheet_cells WHERE compound_name IS NOT NULL
