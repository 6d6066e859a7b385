-- uses: feed_rows, sheet_versions, candidates
WITH
states(change) AS (VALUES ('removed'), ('added')),
feed AS (
    SELECT change, regexp_replace(raw_id, '(?s)^<a href="[^"]*">([^<]*)</a>.*', '\1') AS trial_id, drugs
    FROM (FROM trials UNION ALL BY NAME FROM feed_rows) JOIN states ON change = 'added' OR row_ord IS NOT NULL
    WHERE raw_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY change, trial_id
        ORDER BY posted_at DESC NULLS LAST, row_ord DESC NULLS FIRST, landed_at DESC, file_path DESC, line_no DESC
    ) = 1
),
sheet AS (
    SELECT * FROM sheet_versions JOIN states ON change = 'added' OR NOT is_new
    QUALIFY row_number() OVER (PARTITION BY change, compound_name ORDER BY is_new DESC) = 1
),
known AS (
    SELECT change, lower(unnest([compound_name] || [
        token FOR token IN flatten([
            regexp_split_to_array(cell, '^[\pZ\t-\r\x1c-\x1f\x85]+|,[\pZ\t-\r\x1c-\x1f\x85]*|[\pZ\t-\r\x1c-\x1f\x85]+$')
            FOR cell IN [coalesce(clinical_name, ''), coalesce(other_names, '')]
        ]) IF token <> ''
    ])) AS lower_name
    FROM sheet
),
named AS (
    SELECT change, trial_id, coalesce(right_name, raw_drug) AS drug, lower(drug) AS lower_name
    FROM (SELECT *, unnest(regexp_split_to_array(drugs, ',[\pZ\t-\r\x1c-\x1f\x85]*')) AS raw_drug FROM feed)
    LEFT JOIN corrections ON raw_drug = wrong_name
    WHERE NOT starts_with(drug, 'ND:')
),
linked AS (
    SELECT sheet.change, compound_name, drug_status, trial_id
    FROM sheet LEFT JOIN named ON sheet.change = named.change AND compound_name = drug
),
facts(change, kind, name, value) AS (
    SELECT change, 'status', compound_name, concat_ws(', ', if(trial_id IS NULL, NULL, 'Covid trial'), drug_status)
    FROM linked
    UNION SELECT change, 'trial', compound_name, trial_id FROM linked WHERE trial_id IS NOT NULL
    UNION SELECT change, 'missing', drug, coalesce(array_to_string(cids, ','), '')
    FROM named ANTI JOIN known USING (change, lower_name) ANTI JOIN ignored_names USING (drug)
    LEFT JOIN candidates USING (lower_name)
)
SELECT kind, name, value, min(change) AS change FROM facts GROUP BY ALL HAVING count(*) = 1
