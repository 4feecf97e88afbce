-- The counts that approx_paying_users estimates.
WITH payments AS (
    SELECT geo, user_id, date_trunc('month', paid_at)::DATE AS month, unnest(range(12))::INT AS age
    FROM transaction_log
    WHERE transaction_status = 'completed' AND local_price > 0 AND user_id IS NOT NULL AND paid_at IS NOT NULL
)
SELECT geo, (month + to_months(age))::DATE AS paid_month, count(*) FILTER (age = 0) AS payment_rows,
       count(DISTINCT user_id) FILTER (age = 0) AS monthly_users, count(DISTINCT user_id) AS trailing_users
FROM payments
GROUP BY ALL
HAVING payment_rows > 0
