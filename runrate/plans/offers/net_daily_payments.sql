WITH days AS (
    SELECT transaction_date, user_id, term_id, subscription_id, trial_price_value, term_price_value, term_cadence,
           geo, package_type, customer_type, yearmonth AS transaction_month,
           sum(local_price)::DECIMAL(18, 2) AS monthly_amount_paid
    FROM {{clean_transactions}} GROUP BY ALL
),
subscriptions AS (
    SELECT * FROM subscription_snapshots
    WHERE run_date = DATE '2025-10-17' AND NOT regexp_matches(lower(term_name), 'app | google | apple')
)
SELECT days.*, start_date, subscription_trial_end_date, user_access_expiration_date,
       if(transaction_date < subscription_trial_end_date, 'trialist', 'non_trialist') AS tenure
FROM days LEFT JOIN subscriptions USING (user_id, term_id, subscription_id)
