WITH totals AS (
    SELECT geo, package_type, term_cadence_months, term_price_value, trial_duration_months, trial_price_value,
           calendar_month, sum(churn) AS churn, sum(predicted_active_users) AS predicted_active_users,
           sum(previous_predicted_active_users) AS previous_predicted_active_users
    FROM {{budget_forecast}} GROUP BY ALL
)
SELECT *, CASE WHEN previous_predicted_active_users <> 0 THEN churn / previous_predicted_active_users
               WHEN churn = 0 THEN 0 END AS churn_rate
FROM totals
WHERE COLUMNS(*) IS NOT NULL
