WITH months AS (
    SELECT *, amortised_paying_amount IS NOT NULL
              AND if(is_trialist, month_index, (month_index - trial_duration_months) % nullif(term_cadence_months, 0))
                  = 0 AS is_billed,
           if(is_trialist, trial_price_value, term_price_value) AS price,
           if(is_billed, predicted_active_users * price * gbp_conversion, 0) AS cash
    FROM {{cohort_revenue}} WHERE calendar_month >= DATE '2025-10-01' AND month_index >= 0
)
SELECT geo, package_type, calendar_month,
       coalesce(sum(predicted_active_users) FILTER (is_billed), 0) AS billed_users,
       coalesce(sum(predicted_active_users) FILTER (amortised_paying_amount IS NULL), 0) AS unpriced_users,
       coalesce(sum(cash) FILTER (month_index = 0), 0) AS signup_cash,
       coalesce(sum(cash) FILTER (month_index > 0 AND month_index = trial_duration_months), 0) AS conversion_cash,
       coalesce(sum(cash) FILTER (month_index > 0 AND month_index <> trial_duration_months), 0) AS renewal_cash,
       coalesce(sum(cash), 0) AS gbp_cash
FROM months
GROUP BY geo, package_type, calendar_month
