-- uses: entries
SELECT row_ord, to_json(clinical_list)::VARCHAR AS clinical_name, to_json(other_list)::VARCHAR AS other_names
FROM entries
