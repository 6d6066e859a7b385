-- uses: viewed, blocked_texts
WITH matched AS (
    SELECT
        request_no, page_no::BIGINT AS page_no, drug, n_links, viewed.*,
        lower(regexp_replace(
            coalesce([drug_status, clinical_name, compound_name][request_no], ''), '<[^>]*>', '', 'g'
        )) AS value
    FROM viewed JOIN blocked_texts USING (row_ord)
    JOIN (
        VALUES (1, [''], 0), (2, ['approved', 'trial'], 1), (3, ['σ'], 0), (4, [', nct1', 'wxct'], 0)
    ) AS request(request_no, terms, page_no) ON list_bool_and([contains(text, term) FOR term IN terms])
), shown AS (
    SELECT *, row_number() OVER sorted AS place, count(*) OVER (PARTITION BY request_no) AS n_matches
    FROM matched
    WINDOW sorted AS (
        PARTITION BY request_no
        ORDER BY if(request_no = 4, n_links, 0) DESC, if(request_no = 2, value, '') DESC, value, row_ord
    )
    QUALIFY (place - 1) // 25 = page_no
)
SELECT
    request_no, place, block_no, page_no, n_matches, row_ord, compound_name, structure_url, clinical_name,
    clinical_provider, drug_status, identifier_url, other_names, affinity_html, human_target, viral_bait, mechanism,
    shown.n_links, link_blocks.trials_html, ref_keys
FROM shown LEFT JOIN link_blocks USING (drug)
