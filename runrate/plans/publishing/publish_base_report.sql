SELECT nullif(package_type, '') AS package_type, nullif(term_cadence, '') AS term_cadence,
       nullif(trial_price, '') AS trial_price, nullif(term_price, '') AS term_price, nullif(geo, '') AS geo,
       signup_cohort::VARCHAR AS signup_cohort, nullif(trial_duration, '') AS trial_duration,
       calendar_month::VARCHAR AS calendar_month, month_index, predicted_active_users,
       predicted_amortised_revenue, converted_predicted_amortised_revenue,
       if(is_trialist, 'True', 'False') AS is_trialist,
       if(month_index = 0, predicted_active_users, NULL) AS acquisition
FROM {{cohort_revenue}} AS revenue
WHERE revenue.calendar_month >= DATE '2025-10-01'
