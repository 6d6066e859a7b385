-- The mentions of identified trials, once per compound name that has them as an alias.
-- uses: mentions, aliases
SELECT mentions.*, compound_name
FROM mentions
JOIN (SELECT DISTINCT alias, compound_name FROM aliases WHERE alias <> '-') ON lower(drug) = alias
WHERE trial_id IS NOT NULL
