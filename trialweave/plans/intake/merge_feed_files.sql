-- uses: feed_rows
SELECT
    regexp_replace(raw_id, '(?s)^<a href="[^"]*">([^<]*)</a>.*', '\1') AS trial_id,
    raw_id, title, drugs, trial_type, ctl, ma, posted_at,
    CASE
        WHEN count(row_ord) OVER (PARTITION BY trial_id) = 0 THEN 'inserted'
        WHEN row_ord IS NULL THEN 'updated'
        ELSE 'kept'
    END AS outcome
FROM (FROM trials UNION ALL BY NAME FROM feed_rows)
WHERE raw_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trial_id
    ORDER BY posted_at DESC NULLS LAST, row_ord DESC NULLS FIRST, landed_at DESC, file_path DESC, line_no DESC
) = 1
