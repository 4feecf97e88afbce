WITH lines AS (
    SELECT *, row_number() OVER (
               PARTITION BY geo, trial_cadence, trial_price, term_cadence, term_price, term_type, month_index,
                            summed_local_price
               ORDER BY term_name, term_id, currency, customer_type, package_type, is_trialist, flash_tenure, tax_type
           ) AS place,
           (SELECT day(max(paid_at)) FROM transaction_log WHERE transaction_status = 'completed') AS d
    FROM {{flash_actuals extra_key=term_type,}} WHERE year_month = DATE '2025-10-01'
),
renewals AS (
    SELECT * EXCLUDE (user_count), local_price AS summed_local_price, 1 AS place
    FROM {{ratio_renewals}} WHERE renewal_month = DATE '2025-10-01'
)
SELECT lines.* EXCLUDE (year_month, relevant_cadence_months, amortised_revenue, place, d),
       if(month_index = 0 OR summed_local_price <= 0 OR term_type = 'Single Donation',
          user_count / d * (31 - d), coalesce(forecasted_renewals, 0)) AS added_users,
       user_count + added_users AS forecasted_user_count, user_base + added_users AS forecasted_user_base,
       summed_local_price
           * if(summed_local_price < 0, forecasted_user_count, forecasted_user_base / relevant_cadence_months)
           AS forecasted_amortised_revenue,
       forecasted_amortised_revenue * gbp_conversion AS forecasted_gbp_amortised_revenue,
       forecasted_gbp_amortised_revenue - gbp_amortised_revenue AS added_gbp_revenue
FROM lines
LEFT JOIN renewals USING (geo, trial_cadence, trial_price, term_cadence, term_price, term_type, month_index,
                          summed_local_price, place)
