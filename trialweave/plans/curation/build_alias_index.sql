-- uses: aliases
SELECT * FROM aliases
