-- The whole ledger is gone through twice for every day: once as it then stood, and once as it stands now.
WITH views AS (
    SELECT DISTINCT run_date, unnest([false, true]) AS is_outcome
    FROM subscription_snapshots WHERE run_date < DATE '2025-10-01'
),
seen AS (
    SELECT * FROM transaction_log JOIN views ON is_outcome OR loaded_at::DATE <= run_date
    WHERE transaction_status = 'completed' AND paid_at IS NOT NULL
),
bills AS (
    SELECT run_date, is_outcome, user_id, term_name, term_id, currency, term_cadence, geo, customer_type, package_type,
           is_trialist, {{tenure_at_payment}} AS flash_tenure, trial_price, term_price, tax_type, trial_cadence,
           term_type, date_diff('month', start_date, run_date) AS month_index,
           date_diff('month', year_month, run_date) AS age, coalesce(sum(local_price), 0) AS amount
    FROM seen GROUP BY ALL
),
lines AS (
    SELECT * EXCLUDE (user_id, age), count(*) FILTER (age = 0) AS user_count,
           count(*) FILTER (age BETWEEN 0 AND relevant_cadence_months - 1) AS user_base
    FROM (SELECT * FROM bills WHERE COLUMNS(*) IS NOT NULL)
    JOIN {{flash_cadences}} ON cadence = if(flash_tenure = 'trialist', trial_cadence, term_cadence)
    GROUP BY ALL HAVING max(age) >= 0 AND min(age - relevant_cadence_months) < 0
),
placed AS (
    SELECT *, row_number() OVER (
               PARTITION BY run_date, is_outcome, geo, trial_cadence, trial_price, term_cadence, term_price, term_type,
                            month_index, amount
               ORDER BY term_name, term_id, currency, customer_type, package_type, is_trialist, flash_tenure, tax_type
           ) AS place
    FROM lines
),
renewals AS (
    SELECT * EXCLUDE (users, now, next), 1 AS place, round_even(users * next / nullif(now, 0), 2) AS renewing,
           regexp_replace(term_price, '[^0-9.,-]', '', 'g') AS price,
           if(regexp_full_match(price, '-?(\d+\.?\d{0,2}|\.\d{1,2})'), TRY_CAST(price AS DECIMAL(18, 2)), NULL)
               AS amount
    FROM (SELECT run_date, geo, trial_cadence, trial_price, term_cadence, term_price, term_type, month_index,
                 count(user_id) AS users
          FROM {{past_due_lists}} GROUP BY ALL)
    JOIN {{curve_steps}} USING (geo, term_cadence, term_type, month_index)
),
valued AS (
    SELECT run_date, is_outcome, geo, term_type IN ('Recurring Donations', 'Single Donation') AS is_donation,
           month_index = 0 OR amount <= 0 OR term_type = 'Single Donation' AS at_run_rate,
           amount::DOUBLE * gbp_conversion / if(amount < 0, 1, relevant_cadence_months) AS gbp_each,
           gbp_each * if(amount < 0, user_count, user_base) AS booked,
           gbp_each * if(at_run_rate, user_count / d * greatest(day(last_day(run_date)) - d, 0), coalesce(renewing, 0))
               AS added
    FROM placed
    JOIN (SELECT run_date, is_outcome, day(max(paid_at)) AS d FROM seen GROUP BY ALL) USING (run_date, is_outcome)
    LEFT JOIN renewals USING (run_date, geo, trial_cadence, trial_price, term_cadence, term_price, term_type,
                              month_index, amount, place)
    LEFT JOIN {{fx_daily_rates}} ON currency_code = currency AND rate_date = date_trunc('month', run_date)
)
SELECT run_date, geo, is_donation, coalesce(sum(booked) FILTER (NOT is_outcome), 0) AS booked_gbp,
       coalesce(sum(added) FILTER (NOT is_outcome AND at_run_rate), 0) AS run_rate_gbp,
       coalesce(sum(added) FILTER (NOT is_outcome AND NOT at_run_rate), 0) AS renewal_gbp,
       booked_gbp + run_rate_gbp + renewal_gbp AS forecast_gbp,
       coalesce(sum(booked) FILTER (is_outcome), 0) AS actual_gbp, forecast_gbp - actual_gbp AS error_gbp
FROM valued
GROUP BY run_date, geo, is_donation
