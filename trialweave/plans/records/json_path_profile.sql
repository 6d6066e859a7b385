-- uses: json_places
SELECT shape AS json_path, value_type, count(*) AS n_values, count(DISTINCT fetch_id) AS n_docs
FROM json_places
GROUP BY ALL
