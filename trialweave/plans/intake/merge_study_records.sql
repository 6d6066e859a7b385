-- uses: fetches
SELECT trial_code, fetch_id, fetched_at, doc, n_fetches, n_failed
FROM (SELECT trial_code, count(*) AS n_fetches, count(*) FILTER (NOT usable) AS n_failed FROM fetches GROUP BY ALL)
LEFT JOIN (
    SELECT * FROM fetches WHERE usable
    QUALIFY row_number() OVER (PARTITION BY trial_code ORDER BY fetched_at DESC, fetch_id DESC) = 1
) USING (trial_code)
