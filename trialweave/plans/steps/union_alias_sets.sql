-- uses: aliases
SELECT row_ord, count(*) AS n_spellings, string_agg(spelling, '|' ORDER BY spelling) AS spellings
FROM aliases
GROUP BY row_ord
