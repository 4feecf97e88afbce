WITH entries AS (
    SELECT *, date_trunc('month', start_date)::DATE AS signup_month,
           greatest(date_diff('month', start_date, paid_at::DATE), 0) AS age
    FROM (SELECT DISTINCT subscription_id, paid_at, start_date, currency, local_price
          FROM transaction_log WHERE transaction_status = 'completed' AND lower(customer_type) <> 'test')
    WHERE COLUMNS(*) IS NOT NULL
),
months AS (
    SELECT currency, signup_month, unnest(generate_series(0, max(age)))::INT AS month_index
    FROM entries GROUP BY 1, 2
)
SELECT currency, signup_month, month_index,
       sum(if(age = month_index, local_price, 0))::DECIMAL(28, 2) AS net_cash,
       sum(if(age <= month_index, local_price, 0))::DECIMAL(28, 2) AS cumulative_cash,
       count(DISTINCT subscription_id) AS subscriptions,
       cumulative_cash::DOUBLE / subscriptions AS cash_per_subscription
FROM months JOIN entries USING (currency, signup_month)
GROUP BY 1, 2, 3
