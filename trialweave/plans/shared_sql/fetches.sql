-- Each fetch once, and whether its document is a JSON object or array.
SELECT DISTINCT *, coalesce(json_valid(doc) AND regexp_matches(doc, '^\s*[\[{]'), false) AS usable
FROM study_records
