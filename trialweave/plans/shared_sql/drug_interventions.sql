-- Every fetch's drug interventions, numbered in the order they open.
-- uses: json_values
SELECT
    fetch_id, row_number() OVER (PARTITION BY fetch_id ORDER BY parent) - 1 AS pos, trial_code, fetched_at,
    any_value(text_value) FILTER (key = 'InterventionName') AS name,
    any_value(text_value) FILTER (key = 'InterventionDescription') AS description
FROM json_values
GROUP BY fetch_id, trial_code, fetched_at, parent
HAVING bool_or(key = 'InterventionType' AND contains(text_value, 'Drug'))
