-- uses: spellings
SELECT
    drug, count(*) AS n_mentions, count(raw_id) AS n_raw_id, count(title) AS n_title,
    count(trial_type) AS n_trial_type, count(posted_at) AS n_posted_at, count(is_ctl) AS n_ctl,
    count(is_ma) AS n_ma, count(trial_url) AS n_trial_url
FROM mentions
WHERE lower(drug) = (SELECT lower(drug) AS name FROM spellings GROUP BY name ORDER BY count(*) DESC, name LIMIT 1)
GROUP BY drug
