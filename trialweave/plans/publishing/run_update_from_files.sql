-- uses: refreshed_sheets, ignore_lines, candidates
SELECT
    'catalog' AS output, row_number() OVER (ORDER BY landed_at, file_path, line_no) AS place,
    compound_name AS name, pubchem, drug_status, trials_html
FROM refreshed_sheets
UNION ALL
SELECT 'missing', row_number() OVER (ORDER BY drug), drug, coalesce(array_to_string(cids, ','), ''), NULL, NULL
FROM (
    SELECT drug FROM feed_mentions WHERE lower(drug) NOT IN (SELECT lower(spelling) FROM sheet_spellings)
    EXCEPT SELECT drug FROM ignore_lines WHERE n_fields <= 2
)
LEFT JOIN candidates ON lower(drug) = lower_name
