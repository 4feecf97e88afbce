SELECT geo, yearmonth, sum(local_price)::DECIMAL(28, 2) AS refund_amount
FROM (
    SELECT DISTINCT subscription_id, date_trunc('month', paid_at)::DATE AS yearmonth, term_cadence, geo,
           package_type, customer_type, local_price
    FROM transaction_log
    WHERE tax_type = 'refund' AND paid_at >= DATE '2015-01-01' AND paid_at < DATE '2025-10-01'
      AND lower(customer_type) <> 'test'
)
GROUP BY ALL
