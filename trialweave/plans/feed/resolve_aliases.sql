-- uses: mentions, aliases
SELECT mentions.row_ord, pos, aliases.row_ord AS compound_ord, spelling, drug, compound_name
FROM mentions LEFT JOIN aliases ON lower(drug) = alias
