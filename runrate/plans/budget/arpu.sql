SELECT *, gbp_revenue / nullif(predicted_active_users, 0) AS arpu
FROM (
    SELECT geo, package_type, is_trialist, calendar_month, sum(predicted_active_users) AS predicted_active_users,
           sum(converted_predicted_amortised_revenue) AS gbp_revenue
    FROM {{budget_forecast}} GROUP BY ALL
)
