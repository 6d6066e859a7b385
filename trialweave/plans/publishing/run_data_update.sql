-- uses: handled_mentions, candidates, refreshed
UNPIVOT (
    SELECT
        (SELECT count(*) FROM trials) AS trial_rows,
        count(*) AS mentions,
        count(*) FILTER (handling = 'resolved') AS resolved_mentions,
        count(*) FILTER (handling = 'ignored') AS ignored_mentions,
        count(*) FILTER (handling = 'missing') AS missing_mentions,
        count(DISTINCT drug) FILTER (handling = 'missing') AS report_rows,
        count(DISTINCT drug) FILTER (handling = 'missing' AND cids IS NOT NULL) AS report_rows_with_ids,
        (SELECT count(*) FROM refreshed) AS catalog_rows,
        (SELECT count(trials_html) FROM refreshed) AS catalog_rows_with_trials
    FROM handled_mentions LEFT JOIN candidates ON lower(drug) = lower_name
)
ON COLUMNS(*) INTO NAME metric VALUE n
