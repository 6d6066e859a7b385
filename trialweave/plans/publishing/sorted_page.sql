-- uses: refreshed
SELECT row_number() OVER (ORDER BY lower(drug_status), row_ord) AS place, row_ord, compound_name, drug_status
FROM refreshed
QUALIFY place BETWEEN 26 AND 50
