SELECT term_price_value, calendar_month, month_index, is_trialist, total_cohort_users, predicted_active_users,
       converted_predicted_amortised_revenue, churn, trialist_conversions
FROM {{budget_forecast}}
WHERE package_type = 'DIGITAL Subscriber' AND trial_duration_months = 6 AND trial_price_value = 1
  AND term_cadence_months = 12 AND geo = 'UK' AND signup_cohort = DATE '2025-09-01'
