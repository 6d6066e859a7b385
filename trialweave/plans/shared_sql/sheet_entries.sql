-- The loaded sheet lines with their name lists parsed.
-- uses: sheet_rows
SELECT
    *,
    list_transform(
        [clinical_name, other_names],
        lambda cell: list_filter(
            regexp_split_to_array(
                coalesce(cell, ''), '^[\pZ\t-\r\x1c-\x1f\x85]+|,[\pZ\t-\r\x1c-\x1f\x85]*|[\pZ\t-\r\x1c-\x1f\x85]+$'
            ),
            lambda token: token <> ''
        )
    ) AS lists
FROM sheet_rows
