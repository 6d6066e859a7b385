SELECT row_ord, trial_code, fetch_id, fetched_at, doc
FROM trial_codes JOIN study_records USING (trial_code)
QUALIFY row_number() OVER (PARTITION BY row_ord ORDER BY fetched_at DESC, fetch_id DESC) = 1
