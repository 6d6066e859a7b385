-- uses: tokens
SELECT row_ord, pos, raw_drug AS drug FROM trials LEFT JOIN tokens USING (row_ord)
