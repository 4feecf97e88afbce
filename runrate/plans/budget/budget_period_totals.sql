WITH labelled AS (
    SELECT *, unnest([strftime(calendar_month, '%Y-%m'), strftime(calendar_month, '%Y'), 'all']) AS period_label
    FROM {{budget_forecast}} WHERE calendar_month >= DATE '2025-09-01'
)
SELECT period_label, package_type, sum(predicted_active_users) AS user_months,
       sum(converted_predicted_amortised_revenue) AS gbp_revenue, sum(acquisition) AS acquisition,
       sum(churn) AS churn, sum(trialist_conversions) AS trialist_conversions
FROM labelled
GROUP BY period_label, ROLLUP (package_type)
