-- uses: measurements
SELECT row_ord, string_agg(entry_html, ', ' ORDER BY pos) AS affinity_html FROM measurements GROUP BY row_ord
