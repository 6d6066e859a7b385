-- uses: mentions
SELECT
    category, row_number() OVER (PARTITION BY category ORDER BY n_trials DESC, lower_name) AS place,
    lower_name, n_trials
FROM (
    SELECT category, lower(drug) AS lower_name, count(DISTINCT trial_id) AS n_trials
    FROM (SELECT *, unnest(regexp_split_to_array(trial_type, ',[\pZ\t-\r\x1c-\x1f\x85]*')) AS category FROM mentions)
    WHERE category <> '' AND drug <> '' AND trial_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
