-- uses: listings
SELECT row_ord, raw_id, trial_id, trial_url FROM listings
