-- uses: json_places
WITH
depths AS (SELECT fetch_id, max(depth) AS depth FROM json_places WHERE value_type IN ('object', 'array') GROUP BY ALL),
objects AS (
    SELECT fetch_id, parent, count(text_value) AS n_strings
    FROM json_values
    WHERE key IN ('InterventionType', 'InterventionName', 'InterventionDescription')
    GROUP BY ALL
)
SELECT
    fetch_id, trial_code,
    CASE WHEN usable THEN 'ok' WHEN doc <> '' THEN 'malformed' ELSE 'empty' END AS doc_state,
    depth,
    CASE WHEN usable THEN count(n_strings) END AS n_interventions,
    CASE WHEN usable THEN count(*) FILTER (n_strings < 3) END AS n_incomplete
FROM fetches LEFT JOIN depths USING (fetch_id) LEFT JOIN objects USING (fetch_id)
GROUP BY fetch_id, trial_code, usable, doc, depth
