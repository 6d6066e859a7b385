-- uses: listings
SELECT
    trial_id, row_ord, raw_id, title, drugs, trial_type, ctl, ma, posted_at,
    count(*) OVER (PARTITION BY trial_id) AS n_versions
FROM listings
WHERE trial_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY posted_at DESC NULLS LAST, row_ord DESC) = 1
