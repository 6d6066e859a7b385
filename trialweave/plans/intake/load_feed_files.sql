-- uses: feed_rows
SELECT * EXCLUDE (landed_at) FROM feed_rows
