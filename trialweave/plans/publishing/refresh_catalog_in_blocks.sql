-- uses: mentions, refreshed, blocked_texts
SELECT refreshed.* EXCLUDE (trials_html), coalesce(counted.n_mentions, 0) AS n_mentions, n_links
FROM refreshed JOIN blocked_texts USING (row_ord)
LEFT JOIN (SELECT drug, count(raw_id) AS n_mentions FROM mentions GROUP BY drug) AS counted
    ON counted.drug = refreshed.compound_name
