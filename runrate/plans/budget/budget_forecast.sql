WITH totals AS (
    SELECT package_type, trial_duration_months, trial_price_value, term_price_value, payment_currency, geo,
           signup_cohort, term_cadence_months, calendar_month, month_index, is_trialist,
           sum(total_cohort_users)::BIGINT AS total_cohort_users, sum(active_users)::BIGINT AS active_users,
           coalesce(sum(previous_active_users), 0)::BIGINT AS previous_active_users,
           sum(predicted_active_users) AS predicted_active_users,
           coalesce(sum(predicted_amortised_revenue), 0) AS predicted_amortised_revenue,
           coalesce(sum(converted_predicted_amortised_revenue), 0) AS converted_predicted_amortised_revenue
    FROM {{cohort_revenue}} GROUP BY ALL
)
SELECT *, lag(predicted_active_users, 1, 0) OVER cohort AS previous_predicted_active_users,
       if(month_index = 0, 0, previous_predicted_active_users - predicted_active_users) AS churn,
       if(month_index = 0 AND calendar_month >= DATE '2025-10-01', predicted_active_users, 0) AS acquisition,
       if(month_index = trial_duration_months, predicted_active_users, 0) AS trialist_conversions,
       trial_duration_months <> 0 AND month_index <= trial_duration_months AS churn_is_trialist
FROM totals
WINDOW cohort AS (PARTITION BY package_type, trial_duration_months, trial_price_value, term_price_value,
                               payment_currency, geo, signup_cohort, term_cadence_months ORDER BY calendar_month)
