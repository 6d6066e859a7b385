-- uses: listings
SELECT column_name, n_rows, n_rows - n_filled AS n_missing, n_filled < n_rows AS any_missing
FROM (
    UNPIVOT (
        SELECT
            count(*) AS n_rows, count(is_ctl) AS ctl, count(is_ma) AS ma,
            count(COLUMNS(['trial_id', 'trial_url', 'title', 'drugs', 'trial_type', 'posted_at']))
        FROM listings
    )
    ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_filled
)
