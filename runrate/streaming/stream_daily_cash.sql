WITH days AS (
    SELECT paid_at::DATE AS paid_date, geo, currency, count(*) FILTER (local_price >= 0) AS payments,
           sum(if(local_price >= 0, local_price, 0))::DECIMAL(28, 2) AS payment_amount,
           count(*) FILTER (local_price < 0) AS refunds,
           sum(if(local_price < 0, local_price, 0))::DECIMAL(28, 2) AS refund_amount
    FROM transaction_log
    WHERE transaction_status = 'completed' AND paid_at IS NOT NULL AND local_price IS NOT NULL GROUP BY ALL
)
SELECT days.*, (sum(payment_amount + refund_amount) OVER so_far)::DECIMAL(28, 2) AS month_to_date,
       month_to_date * gbp_conversion AS month_to_date_gbp
FROM days
LEFT JOIN {{fx_daily_rates}} ON currency_code = currency AND rate_date = date_trunc('month', paid_date)::DATE
WINDOW so_far AS (PARTITION BY geo, currency, date_trunc('month', paid_date) ORDER BY paid_date)
