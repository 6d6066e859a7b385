-- uses: mentions
SELECT
    compounds.row_ord, compound_name, mentions.row_ord >> 16 AS block, nullif(count(drug), 0) AS n_mentions,
    string_agg(raw_id, ', ' ORDER BY mentions.row_ord) AS trials_html
FROM compounds LEFT JOIN mentions ON compound_name = drug
GROUP BY ALL
