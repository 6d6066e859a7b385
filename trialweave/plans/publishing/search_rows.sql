-- uses: visible_texts
SELECT search_no, row_ord, compound_name, drug_status
FROM visible_texts
JOIN (VALUES (1, ['approved', 'trial']), (2, ['kinase inhibitor', 'nct0']), (3, ['ca2+'])) AS search(search_no, terms)
    ON list_bool_and([contains(text, term) FOR term IN terms])
