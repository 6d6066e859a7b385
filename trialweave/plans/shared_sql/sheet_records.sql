-- The records of the accepted sheet exports, as written.
-- uses: sheet_survivors, sheet_names
SELECT
    file_path, landed_at, line_no,
    cells[1] AS page, cells[2] AS compound_name, cells[3] AS clinical_name, cells[4] AS other_names,
    cells[5] AS clinical_provider, cells[6] AS drug_status, cells[7] AS pubchem, cells[8] AS drugbank,
    cells[9] AS affinity_type, cells[10] AS affinity_nm, cells[11] AS human_target, cells[12] AS viral_bait,
    cells[13] AS mechanism, cells[14] AS refs, cells[15] AS biochemical_provider, cells[16] AS promising,
    cells[17] AS notes
FROM (
    SELECT *, [fields[list_position(header, name)] FOR name IN names] AS cells
    FROM (SELECT *, (SELECT list FROM sheet_names) AS names FROM sheet_survivors)
    WHERE place > 1 AND len(fields) <= len(header)
        AND list_has_all(header, ['Page', 'Compound Name', 'Clinical name', 'Other names', 'Drug Status'])
)
