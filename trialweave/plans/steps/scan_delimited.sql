-- uses: ignore_lines
SELECT
    if(n_fields <= 2, drug, NULL) AS drug, if(n_fields <= 2, reason, NULL) AS reason,
    if(n_fields > 2, 'more than two fields', NULL) AS set_aside, if(n_fields > 2, line, NULL) AS line
FROM ignore_lines
WHERE regexp_matches(line, '[^\x00-\x20]')
