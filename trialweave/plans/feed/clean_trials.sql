-- uses: listings
SELECT row_ord, raw_id, trial_id, trial_url, title, drugs, trial_type, is_ctl AS ctl, is_ma AS ma, posted_at
FROM listings
