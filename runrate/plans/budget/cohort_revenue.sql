SELECT p.* EXCLUDE (retention_curve_rate, piecewise_retention_rate),
       trial_duration_months <> 0 AND month_index < trial_duration_months AS is_trialist,
       cadence_months AS term_cadence_months,
       if(is_trialist, trial_price_value / trial_duration_months, term_price_value / nullif(cadence_months, 0))
           AS amortised_paying_amount,
       coalesce(fx.gbp_conversion, 1) AS gbp_conversion,
       amortised_paying_amount * predicted_active_users AS predicted_amortised_revenue,
       predicted_amortised_revenue * coalesce(fx.gbp_conversion, 1) AS converted_predicted_amortised_revenue
FROM {{cohort_projection}} AS p
LEFT JOIN {{budget_cadences}} ON cadence = term_cadence
LEFT JOIN {{fx_daily_rates}} AS fx ON currency_code = payment_currency AND rate_date = calendar_month
