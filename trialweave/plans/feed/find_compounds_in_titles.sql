WITH names AS (
    SELECT DISTINCT
        lower(
            regexp_replace(compound_name, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
        ) AS lower_name,
        '(^|[^\pL\p{Nd}])' || regexp_escape(lower_name) || '($|[^\pL\p{Nd}])' AS pattern
    FROM compounds
),
hits AS MATERIALIZED (
    SELECT * FROM (SELECT row_ord, lower(title) AS title, lower(drugs) AS drugs FROM trials)
    JOIN names ON lower_name <> '' AND contains(title, lower_name)
)
SELECT row_ord, lower_name, coalesce(regexp_matches(drugs, pattern), false) AS in_drug_list
FROM hits
WHERE CASE WHEN contains(title, lower_name) THEN regexp_matches(title, pattern) END
