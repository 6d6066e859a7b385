SELECT
    row_ord, compound_name,
    CASE
        WHEN contains(biochemical_provider, 'stock.example') THEN 'vendor'
        WHEN biochemical_provider <> '' THEN 'named'
        ELSE 'fallback'
    END AS kind,
    CASE kind
        WHEN 'vendor' THEN 'ZINC Vendors'
        WHEN 'named' THEN 'provider:' || biochemical_provider
        ELSE 'Pubchem Vendors'
    END AS label,
    CASE kind
        WHEN 'vendor' THEN biochemical_provider
        WHEN 'fallback' THEN 'https://chem.example/compound/' || nullif(pubchem, '') || '#section=Chemical-Vendors'
    END AS url
FROM compounds
