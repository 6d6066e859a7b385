-- uses: handled_mentions
SELECT
    date_trunc('month', posted_at AT TIME ZONE 'UTC')::DATE AS posted_month,
    count(*) AS n_mentions,
    count(*) FILTER (handling = 'resolved') AS n_resolved,
    count(*) FILTER (handling = 'ignored') AS n_ignored,
    count(*) FILTER (handling = 'missing') AS n_missing,
    count(DISTINCT drug) FILTER (handling = 'missing') AS n_missing_names,
    n_resolved / n_mentions AS resolved_share
FROM handled_mentions
GROUP BY posted_month
