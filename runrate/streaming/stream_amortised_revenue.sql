WITH parts AS (
    SELECT *, unnest(range(if(local_price < 0, 1, relevant_cadence_months)))::INT AS age
    FROM transaction_log
    JOIN {{flash_cadences}} ON cadence = if({{tenure_at_payment}} = 'trialist', trial_cadence, term_cadence)
    WHERE transaction_status = 'completed' AND paid_at IS NOT NULL AND year_month IS NOT NULL
      AND local_price IS NOT NULL
)
SELECT geo, package_type, currency, (date_trunc('month', year_month) + to_months(age))::DATE AS revenue_month,
       sum(greatest(local_price, 0)::DOUBLE / relevant_cadence_months) AS earned_revenue,
       sum(least(local_price, 0))::DECIMAL(28, 2) AS refund_amount
FROM parts
GROUP BY ALL
