-- uses: intervention_table, aliases
WITH matched AS (
    SELECT
        trial_code,
        lower(regexp_replace(name, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')) AS alias,
        regexp_extract(
            description, '(?:^|[ (])([0-9]{1,9}(?:[.][0-9]+)?) ?(mg|µg|units)(?:$|[^A-Za-z/])', ['number', 'unit']
        ) AS dose
    FROM intervention_table
), doses AS (
    SELECT *, try_cast(dose.number AS DOUBLE) / if(dose.unit = 'µg', 1000, 1) AS amount FROM matched
)
SELECT
    compound_name, replace(dose.unit, 'µ', 'm') AS unit, count(*) AS n_doses, count(DISTINCT trial_code) AS n_trials,
    min(amount) AS min_dose, median(amount) AS median_dose, max(amount) AS max_dose
FROM doses JOIN (SELECT DISTINCT alias, compound_name FROM aliases WHERE alias <> '-') USING (alias)
WHERE amount IS NOT NULL
GROUP BY ALL
