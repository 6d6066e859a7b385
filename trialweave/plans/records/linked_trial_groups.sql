-- uses: json_values
WITH RECURSIVE
stated AS (
    SELECT trial_code AS here, text_value AS there FROM json_values WHERE key = 'SecondaryId' AND text_value <> ''
),
links AS (FROM stated UNION SELECT there, here FROM stated),
reach AS (
    SELECT trial_code, trial_code AS member FROM (SELECT trial_code FROM study_records UNION SELECT here FROM links)
    UNION
    SELECT trial_code, there FROM reach JOIN links ON member = here
)
SELECT trial_code, min(member) AS group_code, count(*) AS group_size FROM reach GROUP BY trial_code
