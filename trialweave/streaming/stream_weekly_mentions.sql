-- uses: mentions
SELECT
    date_trunc('week', posted_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS week_start, drug,
    count(*) AS n_mentions, count(*) FILTER (ctl = 'Y') AS n_controlled
FROM mentions
WHERE posted_at IS NOT NULL
GROUP BY ALL
