-- The subscriptions that were due in the month of each snapshot of a closed month.
SELECT due.*, term_type, trial_cadence
FROM (
    SELECT DISTINCT run_date, subscription_id, user_id, {{term_key}},
           coalesce(subscription_grace_period_start_date, user_access_expiration_date) AS due_date,
           date_diff('month', start_date, run_date) AS month_index
    FROM subscription_snapshots
    WHERE run_date < DATE '2025-10-01' AND lower(status) = 'active' AND package_type <> 'App Subscription'
) AS due
LEFT JOIN subscriptions_current USING (subscription_id)
WHERE date_trunc('month', due_date) = date_trunc('month', run_date)
