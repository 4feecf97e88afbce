WITH sides AS (
    SELECT package_type, term_cadence, calendar_month, predicted_active_users AS predicted, 0 AS actual
    FROM {{cohort_projection run_date=2025-04-17 last_actual=2025-03-01 use_plan=false}}
    UNION ALL
    SELECT package_type, term_cadence, calendar_month, 0, active_users
    FROM {{cohort_panel}} WHERE signup_cohort <= DATE '2025-03-01'
)
SELECT package_type, term_cadence, calendar_month, sum(predicted) AS predicted_users,
       sum(actual)::BIGINT AS actual_users, predicted_users / nullif(actual_users, 0) AS forecast_ratio
FROM sides
WHERE calendar_month BETWEEN DATE '2025-04-01' AND DATE '2025-09-01'
GROUP BY 1, 2, 3
