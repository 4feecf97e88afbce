SELECT 'renewal' AS row_kind, next_billing_date AS due_date, month_index, customer_type, {{term_key}}, user_count,
       renewed_subs AS due_users
FROM {{expected_renewals}}
UNION ALL
SELECT 'signup', acquisition_date, 0, customer_type, {{term_key}}, NULL, daily_acquisition
FROM {{daily_signups}}
WHERE acquisition_date BETWEEN DATE '2025-10-01' AND DATE '2025-10-31'
