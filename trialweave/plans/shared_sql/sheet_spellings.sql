-- Each loaded sheet line's distinct spellings.
-- uses: sheet_entries
SELECT unnest(list_distinct([compound_name] || flatten(lists))) AS spelling FROM sheet_entries
