-- The published view of the refreshed catalog.
-- uses: refreshed, measurements
WITH
cells AS (SELECT row_ord, nullif(COLUMNS(* EXCLUDE (row_ord)), '') AS '\0' FROM refreshed),
measured AS (
    SELECT row_ord, string_agg(entry_html, '<br/>' ORDER BY pos) AS affinity_html FROM measurements GROUP BY row_ord
),
cited AS (
    SELECT row_ord, [CASE WHEN contains(ref, 'PMID:') THEN lower(ref) ELSE ref END FOR ref IN citations] AS keys
    FROM entries
)
SELECT
    row_ord, compound_name,
    'https://chem.example/image/imgsrv.fcgi?cid=' || pubchem AS structure_url,
    coalesce(nullif(clinical_name, '-'), compound_name) AS clinical_name,
    clinical_provider, drug_status,
    'https://chem.example/compound/' || pubchem AS identifier_url,
    other_names, affinity_html, human_target, viral_bait, mechanism, trials_html,
    nullif(array_to_string(keys, ', '), '') AS ref_keys
FROM cells JOIN cited USING (row_ord) LEFT JOIN measured USING (row_ord)
