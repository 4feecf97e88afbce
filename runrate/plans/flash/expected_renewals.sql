WITH counts AS (
    SELECT next_billing_date, month_index, customer_type, {{term_key}}, count(user_id) AS user_count
    FROM {{due_subscriptions}} GROUP BY ALL
),
due AS (SELECT * FROM counts WHERE COLUMNS(*) IS NOT NULL)
SELECT due.*, piecewise_retention_rate, user_count * coalesce(piecewise_retention_rate, 1) AS renewed_subs
FROM due
LEFT JOIN {{budget_cadences}} ON cadence = trial_duration
LEFT JOIN {{retention_curves}} AS curves
       ON curves.package_type = due.package_type AND curves.term_cadence = due.term_cadence
      AND curves.trial_duration_months = coalesce(cadence_months, 0) AND curves.month_index = due.month_index
