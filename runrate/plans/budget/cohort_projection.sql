WITH stacked AS (
    SELECT * REPLACE ({{currency_of_geo}} AS payment_currency)
    FROM (SELECT * FROM {{cohort_panel}} UNION ALL BY NAME SELECT * FROM {{acquisition_plan}} WHERE {{use_plan}})
),
merged AS (
    SELECT {{cohort_key}}, calendar_month, month_index,
           sum(active_users)::BIGINT AS active_users, sum(total_cohort_users)::BIGINT AS total_cohort_users
    FROM stacked GROUP BY ALL
),
rated AS (
    SELECT merged.*, retention_curve_rate, coalesce(piecewise_retention_rate, 1) AS piecewise_retention_rate,
           lag(active_users) OVER cohort AS previous_active_users,
           calendar_month <= DATE '{{last_actual}}' OR row_number() OVER cohort = 1 AS is_actual
    FROM merged
    LEFT JOIN {{retention_curves}} USING (package_type, trial_duration_months, term_cadence, month_index)
    WINDOW cohort AS (PARTITION BY {{cohort_key}} ORDER BY calendar_month)
)
SELECT * EXCLUDE (is_actual),
       last_value(if(is_actual, active_users, NULL) IGNORE NULLS) OVER cohort
           * product(if(is_actual, 1, piecewise_retention_rate)) OVER cohort AS predicted_active_users
FROM rated
WINDOW cohort AS (PARTITION BY {{cohort_key}} ORDER BY calendar_month)
