-- uses: measurements
SELECT
    human_target, measure,
    row_number() OVER (PARTITION BY human_target, measure ORDER BY min(value_nm), compound_name) AS place,
    compound_name, min(value_nm) AS best_nm
FROM (SELECT *, unnest(targets) AS human_target FROM measurements WHERE value_nm IS NOT NULL)
GROUP BY human_target, measure, compound_name
QUALIFY place <= 3
