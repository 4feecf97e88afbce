WITH members AS (
    SELECT package_type, coalesce(trial_duration_months, 0) AS trial_duration_months, term_cadence,
           coalesce(if(regexp_full_match(trial_price_value, ' *[+-]?(\d+\.?\d*|\.\d+) *'),
                       TRY_CAST(trial_price_value AS DOUBLE), NULL), 0) AS trial_price_value,
           trial_price, term_price,
           if(regexp_full_match(term_price_value, ' *[+-]?(\d+\.?\d*|\.\d+) *'),
              TRY_CAST(term_price_value AS DOUBLE), NULL) AS term_price_value,
           payment_currency, geo, date_trunc('month', signup_cohort)::DATE AS signup_cohort, trial_duration,
           date_trunc('month', start_date) AS start_month, date_trunc('month', adjusted_expiry) AS expiry_month
    FROM {{adjusted_subscriptions}} AS s
    WHERE NOT is_blacklisted AND date_trunc('month', s.signup_cohort) <= DATE '{{last_actual}}'
),
calendar AS (
    SELECT unnest(generate_series(DATE '2015-01-01', DATE '2027-12-01', INTERVAL 1 MONTH))::DATE AS calendar_month
),
counts AS (
    SELECT members.* EXCLUDE (start_month, expiry_month), calendar_month,
           date_diff('month', signup_cohort, calendar_month)::INT AS month_index,
           count(*) FILTER (calendar_month >= signup_cohort AND calendar_month < expiry_month
                            AND calendar_month < DATE '2025-11-01') AS active_users,
           count(*) AS started
    FROM members JOIN calendar ON calendar_month >= start_month
    GROUP BY ALL
)
SELECT * EXCLUDE (started), max(started) OVER (PARTITION BY {{cohort_key}}) AS total_cohort_users
FROM counts
