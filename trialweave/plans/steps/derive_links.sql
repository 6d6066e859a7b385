SELECT
    row_ord, pubchem,
    'https://chem.example/image/imgsrv.fcgi?cid=' || nullif(pubchem, '') AS structure_url,
    'https://chem.example/compound/' || nullif(pubchem, '') AS identifier_url
FROM compounds
