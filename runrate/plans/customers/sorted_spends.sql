-- The lifetime spends from which approx_spend_quantiles picks.
WITH users AS (
    SELECT currency, year(min(paid_at)) AS first_year, sum(local_price) AS spend
    FROM transaction_log
    WHERE transaction_status = 'completed' AND user_id IS NOT NULL AND currency IS NOT NULL
      AND paid_at IS NOT NULL AND local_price IS NOT NULL
    GROUP BY user_id, currency
)
SELECT currency, first_year, list(spend ORDER BY spend) AS spends FROM users GROUP BY ALL
