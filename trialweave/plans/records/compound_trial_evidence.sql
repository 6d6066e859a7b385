-- uses: fetches, compound_trial_links
WITH found AS (
    SELECT trial_code, node.value AS study
    FROM fetches, json_tree(CASE WHEN usable THEN doc END) AS node
    WHERE node.key = 'Study' AND json_type(node.value, '$.Identity.Code') = 'VARCHAR'
        AND (node.value ->> '$.Identity.Code') = trial_code
    QUALIFY row_number() OVER (PARTITION BY trial_code ORDER BY fetched_at DESC, fetch_id DESC, node.id) = 1
), studies AS (
    SELECT
        trial_code,
        (study -> '$.Design.Masked')::VARCHAR = 'true' AS masked,
        nullif(regexp_extract(study ->> '$.Design.Enrollment', '^[0-9]{1,9}$'), '')::BIGINT AS enrolment,
        CASE WHEN json_type(study, '$.Identity.Sponsor') = 'VARCHAR' THEN study ->> '$.Identity.Sponsor' END AS sponsor,
        list_max([
            nullif(regexp_extract(name, '^Phase ([1-4])$', 1), '')::INT
            FOR name IN json_extract_string(study, '$.Design.Phase[*]')
        ]) AS phase
    FROM found
)
SELECT
    compound_name, count(trial_id) AS n_trials, count(trial_code) AS n_recorded, count(*) FILTER (masked) AS n_masked,
    coalesce(sum(enrolment), 0)::BIGINT AS n_enrolled, count(DISTINCT sponsor) AS n_sponsors, max(phase) AS top_phase
FROM (SELECT DISTINCT compound_name FROM compounds)
LEFT JOIN compound_trial_links USING (compound_name)
LEFT JOIN studies ON trial_id = trial_code
GROUP BY compound_name
