SELECT subscription_id, user_id, term_id, status, geo, user_access_expiration_date,
       subscription_grace_period_start_date, is_blacklisted,
       min(run_date) OVER (PARTITION BY subscription_id) AS first_seen, run_date AS last_seen,
       run_date < max(run_date) OVER () AS is_missing
FROM subscription_snapshots
QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY run_date DESC) = 1
