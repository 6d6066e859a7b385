-- uses: sheet_rows
SELECT * EXCLUDE (landed_at) FROM sheet_rows
