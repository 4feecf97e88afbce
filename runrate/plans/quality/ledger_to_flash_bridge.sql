SELECT currency,
       CASE WHEN transaction_status IS DISTINCT FROM 'completed' THEN 'not_completed'
            WHEN paid_at IS NULL THEN 'no_date'
            WHEN list_count([user_id, term_name, term_id, currency, term_cadence, geo, customer_type, package_type,
                             is_trialist, trial_price, term_price, tax_type, trial_cadence]) < 13
              OR start_date IS NULL OR year_month IS NULL THEN 'null_key'
            WHEN cadence IS NULL THEN 'unmapped_cadence'
            ELSE 'amortised' END AS outcome,
       count(*) AS ledger_rows, coalesce(sum(local_price), 0)::DECIMAL(28, 2) AS local_amount
FROM transaction_log
LEFT JOIN {{flash_cadences}} ON cadence = if({{tenure_at_payment}} = 'trialist', trial_cadence, term_cadence)
GROUP BY 1, 2
