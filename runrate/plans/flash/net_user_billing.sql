SELECT * FROM (
    SELECT user_id, term_name, term_id, currency, term_cadence, geo, customer_type, package_type, is_trialist,
           {{tenure_at_payment}} AS flash_tenure, trial_price, term_price, tax_type,
           date_diff('month', start_date, DATE '2025-10-17')::INT AS month_index, trial_cadence, {{extra_key}}
           date_trunc('month', year_month)::DATE AS year_month,
           coalesce(sum(local_price), 0)::DECIMAL(18, 2) AS summed_local_price
    FROM transaction_log
    WHERE transaction_status = 'completed' AND paid_at IS NOT NULL
    GROUP BY ALL
)
WHERE COLUMNS(*) IS NOT NULL
