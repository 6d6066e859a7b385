-- The sheet records, with null tokens read as null outside the name lists.
-- uses: sheet_records, null_tokens
SELECT
    file_path, landed_at, line_no,
    CASE WHEN NOT list_contains(nulls, page) THEN page END AS page,
    CASE WHEN NOT list_contains(nulls, compound_name) THEN compound_name END AS compound_name,
    nullif(clinical_name, '') AS clinical_name,
    nullif(other_names, '') AS other_names,
    list_filter(
        [COLUMNS(* EXCLUDE (nulls, file_path, landed_at, line_no, page, compound_name, clinical_name, other_names))],
        lambda cell: NOT list_contains(nulls, cell)
    )[1] AS '\0'
FROM (SELECT *, (SELECT list FROM null_tokens) AS nulls FROM sheet_records)
