SELECT column_name, label_value, count(*) AS row_count, max(paid_at) AS latest_paid_at
FROM transaction_log UNPIVOT INCLUDE NULLS (
    label_value FOR column_name IN (currency, geo, term_cadence, trial_cadence, package_type, customer_type,
                                    tax_type, transaction_status)
)
GROUP BY ALL
