-- uses: mentions
WITH versions AS (
    SELECT
        row_ord, trial_id, coalesce(listed, []) AS names,
        lag(row_ord) OVER history AS previous_ord, lag(coalesce(listed, [])) OVER history AS previous_names
    FROM listings
    LEFT JOIN (
        SELECT row_ord, list(lower(drug)) AS listed FROM mentions WHERE drug <> '' GROUP BY row_ord
    ) USING (row_ord)
    WHERE trial_id IS NOT NULL
    WINDOW history AS (PARTITION BY trial_id ORDER BY posted_at NULLS FIRST, row_ord)
)
SELECT
    row_ord, lower_name, trial_id, previous_ord,
    CASE WHEN list_contains(names, lower_name) THEN 'added' ELSE 'removed' END AS change
FROM (SELECT *, unnest(list_distinct(names || previous_names)) AS lower_name FROM versions)
WHERE list_contains(names, lower_name) <> list_contains(previous_names, lower_name)
