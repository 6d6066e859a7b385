-- uses: json_places
SELECT fetch_id, pointer AS json_path, trial_code, key AS key_name, value_type, text_value
FROM json_places
WHERE key IN ('InterventionType', 'InterventionName', 'InterventionDescription')
