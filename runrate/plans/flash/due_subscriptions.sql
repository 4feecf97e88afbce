-- The subscriptions that renew in the current month.
SELECT *
FROM subscriptions_current
WHERE (date_trunc('month', next_billing_date) = DATE '2025-10-01' OR last_billing_date = DATE '2025-10-17')
  AND package_type <> 'App Subscription'
