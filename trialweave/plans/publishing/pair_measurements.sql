-- uses: measurements
SELECT row_ord, pos, compound_name, measure, affinity, entry_html FROM measurements
