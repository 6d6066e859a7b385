-- uses: handled_mentions
SELECT
    *,
    CASE WHEN NOT ignored THEN row_number() OVER (PARTITION BY ignored ORDER BY n_mentions DESC, drug) END AS priority
FROM (
    SELECT drug, count(*) AS n_mentions, min(row_ord) AS first_ord, handling = 'ignored' AS ignored
    FROM handled_mentions WHERE handling <> 'resolved' GROUP BY ALL
)
