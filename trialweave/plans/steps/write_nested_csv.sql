-- uses: drug_interventions
SELECT fetch_id, to_json(list({'name': name, 'description': description} ORDER BY pos))::VARCHAR AS interventions
FROM drug_interventions
GROUP BY fetch_id
