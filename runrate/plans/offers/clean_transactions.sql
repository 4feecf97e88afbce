SELECT DISTINCT paid_at::DATE AS transaction_date, date_trunc('month', paid_at)::DATE AS yearmonth, user_id,
       tax_type, transaction_status, term_name, term_id, subscription_id, local_price, term_price_value,
       trial_price_value, expires, tax, tax_base, tax_rate, tax_country, term_cadence, geo, package_type,
       customer_type, term_price, trial_duration
FROM transaction_log
WHERE customer_type <> 'Test' AND paid_at <= TIMESTAMP '2025-10-17 00:00:00'
