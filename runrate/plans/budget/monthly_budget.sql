-- The budget's totals per forecast month.
SELECT calendar_month, sum(predicted_active_users) AS predicted_active_users, sum(acquisition) AS acquisition,
       sum(churn) AS churn, sum(trialist_conversions) AS trialist_conversions,
       sum(converted_predicted_amortised_revenue) AS gbp_revenue
FROM {{budget_forecast}}
WHERE calendar_month >= DATE '2025-10-01'
GROUP BY calendar_month
