SELECT user_access_expiration_date AS due_date, due.geo, count(DISTINCT due.subscription_id) AS due_count,
       count(DISTINCT paid.subscription_id) AS renewed_count,
       count(DISTINCT paid.subscription_id) FILTER (paid_at::DATE = user_access_expiration_date) AS on_time_count
FROM subscription_snapshots AS due
LEFT JOIN transaction_log AS paid
       ON paid.subscription_id = due.subscription_id AND transaction_status = 'completed' AND local_price > 0
      AND paid_at::DATE - user_access_expiration_date BETWEEN 0 AND 28
WHERE run_date = DATE '2025-09-17' AND lower(status) = 'active' AND subscription_grace_period_start_date IS NULL
  AND due.package_type <> 'App Subscription'
  AND user_access_expiration_date BETWEEN DATE '2025-09-18' AND DATE '2025-10-17'
GROUP BY 1, 2
