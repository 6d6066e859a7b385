SELECT row_ord, drug, reason, count(*) OVER (PARTITION BY drug) AS n_rows
FROM ignored_names
QUALIFY row_ord = min(row_ord) OVER (PARTITION BY drug)
