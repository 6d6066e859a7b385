-- uses: listings
SELECT
    row_ord, nullif(trial_id, '') AS trial_id, nullif(trial_url, '') AS trial_url, nullif(title, '') AS title,
    nullif(drugs, '') AS drugs, nullif(trial_type, '') AS trial_type, is_ctl AS ctl, is_ma AS ma
FROM listings
