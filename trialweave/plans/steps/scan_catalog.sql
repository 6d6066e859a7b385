-- uses: sheet_cells
SELECT * EXCLUDE (lists) REPLACE (
    to_json(lists[1])::VARCHAR AS clinical_name, to_json(lists[2])::VARCHAR AS other_names
)
FROM (
    SELECT
        * EXCLUDE (landed_at),
        list_transform(
            [clinical_name, other_names],
            lambda cell: list_filter(
                regexp_split_to_array(
                    coalesce(cell, ''), '^[\pZ\t-\r\x1c-\x1f\x85]+|,[\pZ\t-\r\x1c-\x1f\x85]*|[\pZ\t-\r\x1c-\x1f\x85]+$'
                ),
                lambda token: token <> ''
            )
        ) AS lists
    FROM sheet_cells
)
