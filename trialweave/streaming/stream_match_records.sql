-- uses: listings, fetches
SELECT row_ord, fetch_id, trial_id, (epoch_us(fetched_at) - epoch_us(posted_at)) // 1000000 AS lag_seconds
FROM listings JOIN fetches ON trial_id = trial_code
WHERE fetched_at BETWEEN posted_at AND posted_at + INTERVAL 168 HOUR
