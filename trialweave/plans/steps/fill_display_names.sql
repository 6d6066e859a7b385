SELECT row_ord, compound_name, coalesce(nullif(nullif(clinical_name, ''), '-'), compound_name) AS clinical_name
FROM compounds
