-- uses: cell_changes
SELECT * FROM cell_changes
