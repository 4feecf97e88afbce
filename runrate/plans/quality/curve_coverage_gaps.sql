SELECT package_type, trial_duration_months, term_cadence,
       CASE WHEN last_observed IS NULL THEN 'no_curve'
            WHEN retention_curve_rate IS NULL THEN 'past_tail' ELSE 'flat_tail' END AS reason,
       min(month_index) AS first_month_index, min(calendar_month) AS first_month,
       sum(predicted_active_users) AS user_months,
       coalesce(sum(converted_predicted_amortised_revenue), 0) AS gbp_revenue
FROM {{cohort_revenue}}
LEFT JOIN {{retention_curves}} USING (package_type, trial_duration_months, term_cadence, month_index)
LEFT JOIN (
    SELECT package_type, trial_duration_months, term_cadence, max(month_index) AS last_observed
    FROM {{retention_curves tail_months=0}} GROUP BY ALL
) USING (package_type, trial_duration_months, term_cadence)
WHERE calendar_month >= DATE '2025-10-01' AND month_index > coalesce(last_observed, 0) AND predicted_active_users > 0
GROUP BY ALL
