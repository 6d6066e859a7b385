-- uses: mentions, latest_interventions
SELECT
    trial_id,
    lower(regexp_replace(name, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')) AS lower_name,
    CASE WHEN count(DISTINCT side) = 2 THEN 'both' ELSE min(side) END AS found_in
FROM (
    SELECT trial_id, drug AS name, 'feed' AS side FROM mentions
    UNION ALL
    SELECT trial_code, name, 'record' FROM latest_interventions
)
WHERE lower_name <> ''
    AND trial_id IN (SELECT trial_id FROM listings INTERSECT SELECT trial_code FROM latest_interventions)
GROUP BY trial_id, lower_name
