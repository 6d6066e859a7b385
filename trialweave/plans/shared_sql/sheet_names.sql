-- The headers of the catalog sheet.
SELECT [
    'Page', 'Compound Name', 'Clinical name', 'Other names', 'Clinical provider', 'Drug Status', 'Pubchem',
    'Drugbank', 'Affinity Type', 'Affinity (nM)', 'Human Target', 'Viral Bait', 'Mechanism', 'References',
    'Biochemical provider', 'Promising', 'Notes'
] AS list
