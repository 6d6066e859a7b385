-- The catalog with its lists parsed and its identifier in comparable form.
SELECT * EXCLUDE (lists), lists[1] AS clinical_list, lists[2] AS other_list, lists[3] AS targets
FROM (
    SELECT
        *,
        list_transform(
            [clinical_name, other_names, human_target],
            lambda cell: list_filter(
                regexp_split_to_array(
                    coalesce(cell, ''), '^[\pZ\t-\r\x1c-\x1f\x85]+|,[\pZ\t-\r\x1c-\x1f\x85]*|[\pZ\t-\r\x1c-\x1f\x85]+$'
                ),
                lambda token: token <> ''
            )
        ) AS lists,
        CASE WHEN regexp_full_match(pubchem, '[0-9]+') THEN ltrim(pubchem, '0') END AS number,
        coalesce(string_split(nullif(regexp_replace(affinity_type, '(, )+$', ''), ''), ', '), []) AS measures,
        coalesce(string_split(nullif(regexp_replace(affinity_nm, '(, )+$', ''), ''), ', '), []) AS affinities,
        coalesce(regexp_split_to_array(nullif(regexp_replace(refs, '(, ?)+$', ''), ''), ', ?'), []) AS citations
    FROM compounds
)
