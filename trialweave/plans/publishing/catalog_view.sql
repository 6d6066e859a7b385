-- uses: viewed
SELECT * FROM viewed
