WITH priced AS (
    SELECT due_date, geo, row_kind, due_users, gbp_conversion,
           coalesce(trial.cadence_months > 0 AND month_index < trial.cadence_months, false) AS in_trial,
           if(in_trial, trial.cadence_months, term.cadence_months) AS months,
           coalesce(TRY_CAST(regexp_extract(if(in_trial, trial_price, term_price), '\d+(\.\d+)?') AS DOUBLE), 0)
               AS price,
           gbp_conversion IS NOT NULL AND coalesce(months, 0) <> 0 AS is_priced
    FROM {{flash_upcoming}}
    LEFT JOIN {{budget_cadences}} AS trial ON trial.cadence = trial_duration
    LEFT JOIN {{budget_cadences}} AS term ON term.cadence = term_cadence
    LEFT JOIN {{fx_daily_rates}} ON currency_code = {{currency_of_geo}} AND rate_date = DATE '2025-10-01'
    WHERE due_date >= DATE '2025-10-17'
)
SELECT due_date, geo, row_kind, sum(priced.due_users) AS due_users,
       sum(if(is_priced, 0, priced.due_users)) AS unpriced_users,
       sum(if(is_priced, priced.due_users * price * gbp_conversion, 0)) AS gbp_cash,
       sum(if(is_priced, priced.due_users * price * gbp_conversion / months, 0)) AS gbp_amortised_revenue
FROM priced
GROUP BY 1, 2, 3
