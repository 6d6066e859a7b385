-- uses: feed_records
SELECT * EXCLUDE (landed_at, accepted) FROM feed_records
