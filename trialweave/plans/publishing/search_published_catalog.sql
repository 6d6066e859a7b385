-- uses: search_rows
SELECT * FROM search_rows
