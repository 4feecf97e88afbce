SELECT subscription_id, package_type, coalesce(trial_duration_months, 0) AS trial_duration_months, term_cadence,
       geo, start_date, adjusted_expiry,
       date_diff('month', start_date, least(adjusted_expiry, run_date))::INT AS duration,
       coalesce(adjusted_expiry < run_date, false)::INT AS churned
FROM {{adjusted_subscriptions}}
