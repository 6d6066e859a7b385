-- uses: refreshed
SELECT row_ord, compound_name, compounds.drug_status AS old_status, refreshed.drug_status
FROM compounds JOIN refreshed USING (row_ord, compound_name)
