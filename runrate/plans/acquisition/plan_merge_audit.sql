WITH figures AS (
    SELECT {{term_key}}, signup_cohort AS plan_month, signups FROM {{signup_trend_forecast}}
    UNION ALL BY NAME
    SELECT {{term_key}}, plan_month, planned_users FROM {{planned_signups}}
    UNION ALL BY NAME
    SELECT {{term_key}}, signup_cohort AS plan_month, active_users FROM {{acquisition_plan}} WHERE month_index = 0
),
terms AS (
    SELECT plan_month, max(signups) AS trend, max(planned_users) AS planned, max(active_users) AS budgeted
    FROM figures GROUP BY {{term_key}}, plan_month
)
SELECT plan_month,
       CASE WHEN trend IS NULL THEN 'plan_only' WHEN planned IS NULL THEN 'trend_only' ELSE 'overridden' END
           AS outcome,
       count(*) AS term_count, coalesce(sum(trend), 0)::BIGINT AS trend_users,
       coalesce(sum(planned), 0) AS planned_users, coalesce(sum(budgeted), 0)::BIGINT AS budget_users
FROM terms
GROUP BY 1, 2
