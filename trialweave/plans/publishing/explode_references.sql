-- uses: entries
SELECT
    row_ord,
    place - 1 AS pos,
    CASE WHEN contains(ref, 'PMID:') THEN lower(ref) ELSE ref END AS ref_key,
    ref AS label_ref,
    '[' || CASE WHEN place <= 26 THEN chr(96 + place::INT) ELSE place::VARCHAR END || ']' AS label_alpha,
    '[' || place || ']' AS label_number
FROM (SELECT row_ord, generate_subscripts(citations, 1) AS place, unnest(citations) AS ref FROM entries)
