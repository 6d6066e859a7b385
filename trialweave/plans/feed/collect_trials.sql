-- uses: mentions
SELECT drug, count(*) AS n_mentions, string_agg(raw_id, ', ' ORDER BY row_ord) AS trials_html
FROM mentions
GROUP BY drug
