-- uses: mentions
SELECT drug, row_ord >> 16 AS block, count(*) AS n_mentions, string_agg(raw_id, ', ' ORDER BY row_ord) AS trials_html
FROM mentions
GROUP BY drug, block
