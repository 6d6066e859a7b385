-- uses: entries
SELECT compounds.* EXCLUDE (page) REPLACE (
    coalesce(array_to_string(clinical_list, ', '), '') AS clinical_name,
    coalesce(array_to_string(other_list, ', '), '') AS other_names
)
FROM compounds JOIN entries USING (row_ord)
