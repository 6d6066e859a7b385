-- uses: mentions, aliases
WITH credits AS (
    SELECT
        aliases.row_ord, trial_id,
        min(mentions.row_ord) AS first_ord, arg_min(raw_id, mentions.row_ord) AS link
    FROM mentions JOIN aliases ON lower(drug) = alias
    WHERE alias <> '-' AND trial_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    row_ord, compound_name,
    concat_ws(', ', CASE WHEN count(link) > 0 THEN 'Covid trial' END, compounds.drug_status) AS drug_status,
    count(link) AS n_trials,
    string_agg(link, ', ' ORDER BY first_ord) AS trials_html
FROM compounds LEFT JOIN credits USING (row_ord)
GROUP BY row_ord, compound_name, compounds.drug_status
