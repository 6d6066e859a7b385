-- uses: viewed, visible_texts
WITH matched AS (
    SELECT
        request_no, viewed.*,
        lower(regexp_replace(
            coalesce([viewed.drug_status, viewed.clinical_name, affinity_html][request_no], ''), '<[^>]*>', '', 'g'
        )) AS value
    FROM viewed JOIN visible_texts USING (row_ord)
    JOIN (VALUES (1, ['']), (2, ['approved', 'trial']), (3, ['kinase inhibitor', 'nct0'])) AS request(request_no, terms)
        ON list_bool_and([contains(text, term) FOR term IN terms])
)
SELECT
    request_no, row_number() OVER sorted AS place, (row_number() OVER sorted - 1) // 25 AS page_no,
    count(*) OVER (PARTITION BY request_no) AS n_matches, * EXCLUDE (request_no, value)
FROM matched
WINDOW sorted AS (PARTITION BY request_no ORDER BY if(request_no = 2, value, '') DESC, value, row_ord)
