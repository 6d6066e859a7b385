-- The typed rows of the accepted feed files.
-- uses: feed_records
SELECT * EXCLUDE (accepted, read_as) REPLACE (
    CASE
        WHEN regexp_full_match(posted_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
        THEN try_strptime(posted_at, '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC'
    END AS posted_at
)
FROM feed_records
WHERE accepted
