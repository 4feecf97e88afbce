SELECT nullif(geo, '') AS geo, nullif(package_type, '') AS package_type, term_cadence_months, term_price_value,
       trial_duration_months, trial_price_value, calendar_month::VARCHAR AS calendar_month, churn, is_trialist,
       churn_is_trialist
FROM {{budget_forecast}} AS budget
WHERE budget.calendar_month >= DATE '2025-10-01'
