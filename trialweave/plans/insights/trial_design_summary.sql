-- uses: listings
SELECT grouping(trial_type, is_ctl, is_ma) AS rolled_up, trial_type, is_ctl AS ctl, is_ma AS ma, count(*) AS n_trials
FROM (
    SELECT * FROM listings WHERE trial_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY posted_at DESC NULLS LAST, row_ord DESC) = 1
)
GROUP BY CUBE (trial_type, is_ctl, is_ma)
HAVING n_trials > 0
