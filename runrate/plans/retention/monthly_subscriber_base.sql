SELECT package_type, calendar_month, sum(active_users)::BIGINT AS active_users,
       coalesce(sum(total_cohort_users) FILTER (signup_cohort = calendar_month), 0)::BIGINT AS signups
FROM {{cohort_panel}}
WHERE calendar_month <= DATE '{{last_actual}}'
GROUP BY ALL
