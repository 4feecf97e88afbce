WITH lifetimes AS (
    SELECT run_date, package_type, coalesce(trial_duration_months, 0) AS trial_months, term_cadence,
           date_diff('month', start_date, least(adjusted_expiry, run_date)) AS month_index,
           coalesce(adjusted_expiry < run_date, false)::INT AS churned
    FROM {{adjusted_subscriptions every_snapshot=true}}
),
-- The share of those at risk who stay. It is 1 in a month that nobody ends in, and month 0 has none.
rates AS (
    SELECT run_date, package_type, trial_months, term_cadence, month_index,
           1 - sum(churned) / sum(count(*)) OVER (PARTITION BY run_date, package_type, trial_months, term_cadence
                                                  ORDER BY month_index DESC) AS rate
    FROM lifetimes WHERE month_index > 0
    GROUP BY run_date, package_type, trial_months, term_cadence, month_index
),
due AS (
    SELECT due.*, coalesce(cadence_months, 0) AS trial_months,
           EXISTS (FROM transaction_log AS ledger
                   WHERE ledger.subscription_id = due.subscription_id AND transaction_status = 'completed'
                     AND local_price > 0 AND paid_at::DATE BETWEEN due_date AND last_day(due_date)) AS has_renewed
    FROM {{past_due_lists}} AS due LEFT JOIN {{budget_cadences}} ON cadence = trial_duration
)
SELECT run_date, geo, term_cadence, count(*) AS due_count, sum(coalesce(rate, 1)) AS fitted_renewals,
       coalesce(sum(next / nullif(now, 0)), 0) AS external_renewals,
       count(*) - count(next / nullif(now, 0)) AS unrated_count, count(*) FILTER (has_renewed) AS actual_renewals
FROM due
LEFT JOIN rates USING (run_date, package_type, trial_months, term_cadence, month_index)
LEFT JOIN {{curve_steps}} USING (geo, term_cadence, term_type, month_index)
GROUP BY run_date, geo, term_cadence
