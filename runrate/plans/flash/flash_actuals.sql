WITH series AS (
    SELECT * EXCLUDE (year_month, user_count, relevant_cadence, amortised_summed_local_price),
           list({'month': year_month, 'users': user_count}) AS bills,
           min(year_month) AS first_bill, max(year_month) AS last_bill
    FROM {{billed_users}} WHERE relevant_cadence_months IS NOT NULL GROUP BY ALL
),
months AS (
    SELECT * EXCLUDE (first_bill, last_bill, relevant_cadence_months),
           unnest(generate_series(first_bill, last_bill + to_months(relevant_cadence_months - 1),
                                  INTERVAL 1 MONTH))::DATE AS year_month,
           relevant_cadence_months
    FROM series
),
counted AS (
    SELECT * EXCLUDE (bills),
           list_sum([if(bill.month = year_month, bill.users, 0) FOR bill IN bills])::BIGINT AS user_count,
           list_sum([if(date_diff('month', bill.month, year_month) BETWEEN 0 AND relevant_cadence_months - 1,
                        bill.users, 0) FOR bill IN bills])::BIGINT AS user_base
    FROM months
)
SELECT counted.*,
       summed_local_price::DOUBLE * if(summed_local_price < 0, user_count, user_base / relevant_cadence_months)
           AS amortised_revenue,
       gbp_conversion, amortised_revenue * gbp_conversion AS gbp_amortised_revenue
FROM counted LEFT JOIN {{fx_daily_rates}} ON currency_code = currency AND rate_date = year_month
