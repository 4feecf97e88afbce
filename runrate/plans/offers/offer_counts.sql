SELECT geo, term_cadence, package_type, customer_type, monthly_amount_paid, transaction_month,
       count(subscription_id) AS number_of_offers
FROM {{net_daily_payments}}
WHERE customer_type = 'Subscription' AND transaction_month >= DATE '2024-01-01'
  AND monthly_amount_paid IN (20.00, 25.00, 34.99, 40.99, 49.00, 74.99, 86.99)
GROUP BY ALL
