SELECT user_id, term_id, currency, tax_type, year_month,
       coalesce(sum(local_price), 0)::DECIMAL(28, 2) AS summed_local_price, count(*) AS ledger_rows,
       max(loaded_at) AS last_loaded_at
FROM transaction_log
WHERE transaction_status = 'completed' AND paid_at IS NOT NULL
GROUP BY ALL
