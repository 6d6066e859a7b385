WITH RECURSIVE visits AS (
    SELECT wrong_name, right_name AS name FROM corrections
    UNION
    SELECT visits.wrong_name, right_name FROM visits JOIN corrections ON corrections.wrong_name = name
)
SELECT
    wrong_name,
    any_value(name) FILTER (name NOT IN (SELECT wrong_name FROM corrections)) AS final_name,
    CASE WHEN bool_or(name NOT IN (SELECT wrong_name FROM corrections)) THEN count(*) END AS n_steps,
    bool_and(name IN (SELECT wrong_name FROM corrections)) AS circular
FROM visits
GROUP BY wrong_name
