-- The links that a refresh attaches to each name, by blocks of 65,536 feed rows.
-- uses: mentions, aliases
SELECT
    drug, mentions.row_ord >> 16 AS block_no, count(*) AS n_links,
    string_agg(raw_id, ', ' ORDER BY mentions.row_ord) AS trials_html
FROM mentions JOIN aliases ON lower(drug) = alias
WHERE raw_id IS NOT NULL
GROUP BY ALL
