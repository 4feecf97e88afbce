WITH budgets AS (
    SELECT 0 AS loss_percent, * FROM {{monthly_budget loss_percent=0}}
    UNION ALL SELECT 60, * FROM {{monthly_budget loss_percent=60}}
    UNION ALL SELECT 80, * FROM {{monthly_budget}}
    UNION ALL SELECT 100, * FROM {{monthly_budget loss_percent=100}}
)
SELECT loss_percent, calendar_month, predicted_active_users, churn, gbp_revenue,
       gbp_revenue / nullif(sum(if(loss_percent = 80, gbp_revenue, 0)) OVER (PARTITION BY calendar_month), 0)
           AS revenue_ratio
FROM budgets
