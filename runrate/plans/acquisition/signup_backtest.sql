WITH trials AS (
    SELECT cutoff::DATE AS cutoff_month,
           unnest(generate_series(cutoff + INTERVAL 1 MONTH, DATE '2025-09-01', INTERVAL 1 MONTH))::DATE
               AS signup_cohort
    FROM generate_series(DATE '2024-09-01', DATE '2025-08-01', INTERVAL 1 MONTH) AS cutoffs (cutoff)
),
figures AS (
    SELECT * FROM {{trend_paths}}
    UNION ALL BY NAME
    SELECT struct_pack({{term_key}}) AS term, cutoff_month, signup_cohort, total_cohort_users
    FROM {{term_signups}} JOIN trials USING (signup_cohort)
),
terms AS (
    SELECT cutoff_month, signup_cohort,
           coalesce(sum(signups), 0) AS forecast, coalesce(sum(total_cohort_users), 0) AS actual
    FROM figures GROUP BY term, cutoff_month, signup_cohort
)
SELECT cutoff_month, signup_cohort, date_diff('month', cutoff_month, signup_cohort)::INT AS months_ahead,
       coalesce(sum(forecast), 0)::BIGINT AS forecast_signups, coalesce(sum(actual), 0)::BIGINT AS actual_signups,
       coalesce(sum(abs(forecast - actual)), 0)::BIGINT AS absolute_error,
       absolute_error / nullif(actual_signups, 0) AS error_share
FROM trials LEFT JOIN terms USING (cutoff_month, signup_cohort)
GROUP BY cutoff_month, signup_cohort
