-- The loaded sheet lines with the loaded feed lines attached by exact name.
-- uses: feed_mentions, sheet_spellings
SELECT * EXCLUDE (page, lists, drug) REPLACE (
    coalesce(array_to_string(lists[1], ', '), '') AS clinical_name,
    coalesce(array_to_string(lists[2], ', '), '') AS other_names,
    concat_ws(', ', CASE WHEN trials_html IS NOT NULL THEN 'Covid trial' END, drug_status) AS drug_status
)
FROM sheet_entries
LEFT JOIN (
    SELECT drug, string_agg(raw_id, ', ' ORDER BY landed_at, file_path, line_no) AS trials_html
    FROM feed_mentions JOIN sheet_spellings ON lower(drug) = lower(spelling)
    GROUP BY drug
) ON compound_name = drug
