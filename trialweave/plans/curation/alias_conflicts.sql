-- uses: aliases
SELECT alias, compound_name, count(*) OVER (PARTITION BY alias) AS n_owners, alias = lower(compound_name) AS is_own_name
FROM (SELECT DISTINCT alias, compound_name FROM aliases WHERE alias <> '-')
QUALIFY n_owners > 1
