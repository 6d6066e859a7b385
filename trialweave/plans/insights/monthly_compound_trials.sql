-- uses: linked_mentions
SELECT
    compound_name, date_trunc('month', linked_at AT TIME ZONE 'UTC')::DATE AS posted_month, count(*) AS n_new,
    (sum(count(*)) OVER (PARTITION BY compound_name ORDER BY posted_month))::BIGINT AS n_total
FROM (SELECT compound_name, trial_id, min(posted_at) AS linked_at FROM linked_mentions GROUP BY ALL)
WHERE linked_at IS NOT NULL
GROUP BY compound_name, posted_month
