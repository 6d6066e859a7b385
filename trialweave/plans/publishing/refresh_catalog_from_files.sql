-- uses: refreshed_sheets
SELECT * EXCLUDE (landed_at) FROM refreshed_sheets
