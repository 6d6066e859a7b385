-- uses: sheet_records
SELECT * EXCLUDE (landed_at) FROM sheet_records
