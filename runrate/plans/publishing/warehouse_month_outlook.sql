WITH parts AS (
    SELECT geo, converted_predicted_amortised_revenue AS budget
    FROM {{budget_forecast}} WHERE calendar_month = DATE '2025-10-01'
    UNION ALL BY NAME
    SELECT geo, gbp_amortised_revenue AS booked, user_base
    FROM {{flash_actuals}} WHERE year_month = DATE '2025-10-01'
    UNION ALL BY NAME
    SELECT geo, row_kind, gbp_amortised_revenue AS coming, due_users FROM {{upcoming_revenue}}
)
SELECT geo, coalesce(sum(budget), 0) AS budget_gbp, coalesce(sum(booked), 0) AS booked_gbp,
       coalesce(sum(coming) FILTER (row_kind = 'renewal'), 0) AS renewal_gbp,
       coalesce(sum(coming) FILTER (row_kind = 'signup'), 0) AS signup_gbp,
       booked_gbp + renewal_gbp + signup_gbp AS forecast_gbp,
       coalesce(sum(user_base), 0)::BIGINT AS booked_base, booked_base + coalesce(sum(due_users), 0) AS forecast_base
FROM parts
GROUP BY geo
