-- One row per catalog row and distinct spelling.
-- uses: entries
SELECT DISTINCT row_ord, spelling, compound_name, lower(spelling) AS alias
FROM (SELECT *, unnest([compound_name] || clinical_list || other_list) AS spelling FROM entries)
