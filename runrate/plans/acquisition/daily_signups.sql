SELECT {{term_key}},
       unnest(generate_series(signup_cohort, last_day(signup_cohort), INTERVAL 1 DAY))::DATE AS acquisition_date,
       {{customer_type_of_package}} AS customer_type,
       active_users / day(last_day(signup_cohort)) AS daily_acquisition
FROM {{acquisition_plan}}
WHERE month_index = 0
