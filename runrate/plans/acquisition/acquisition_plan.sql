WITH plan AS (SELECT {{term_key}}, plan_month AS signup_cohort, planned_users FROM {{planned_signups}}),
months AS (
    SELECT {{term_key}}, signup_cohort,
           unnest(generate_series(signup_cohort, DATE '2027-12-01', INTERVAL 1 MONTH))::DATE AS calendar_month,
           if({{withdraw}} AND geo = 'EUR' AND term_cadence = 'month' AND term_price = 'EUR99.00',
              0, coalesce(round_even(planned_users, 0)::BIGINT, signups)) AS size
    FROM {{signup_trend_forecast}} LEFT JOIN plan USING ({{term_key}}, signup_cohort)
)
SELECT {{term_key}}, signup_cohort, calendar_month,
       date_diff('month', signup_cohort, calendar_month)::INT AS month_index,
       if(month_index = 0, size, 0) AS active_users, size AS total_cohort_users,
       coalesce(TRY_CAST(regexp_extract(term_price, '\d+(\.\d+)?') AS DOUBLE), 0) AS term_price_value,
       coalesce(TRY_CAST(regexp_extract(trial_price, '\d+(\.\d+)?') AS DOUBLE), 0) AS trial_price_value,
       coalesce(cadence_months, 0) AS trial_duration_months
FROM months LEFT JOIN {{budget_cadences}} ON cadence = trial_duration
